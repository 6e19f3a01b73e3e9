-- Current learners per module once the stream has read the whole extract.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT e_module, count(DISTINCT e_student) AS learners
FROM cur WHERE e_status = '1'
GROUP BY e_module
