-- The enrolment state once the stream has read the whole extract: the latest version of every enrolment.
SELECT * FROM enrolments
QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1
