-- Current enrolments failing a validity check, with the first failing reason.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
r AS (
    SELECT e.e_id,
           CASE WHEN e.e_status IS NULL THEN 'missing_status'
                WHEN e.e_type IS NULL OR e.e_type NOT IN ('PR', 'CS') THEN 'bad_type'
                WHEN e.e_student NOT IN (SELECT student_id FROM learners) THEN 'unknown_learner'
                WHEN e.e_module NOT IN (SELECT m_id FROM modules) THEN 'unknown_module'
                WHEN e.e_type = 'CS' AND (e.e_parent IS NULL OR e.e_parent NOT IN (SELECT e_id FROM cur WHERE e_type = 'PR')) THEN 'bad_parent'
                WHEN e.e_type = 'PR' AND e.e_parent IS NOT NULL THEN 'unexpected_parent'
                WHEN e.e_end < e.e_start THEN 'end_before_start'
           END AS reason
    FROM cur e
)
SELECT e_id, reason FROM r WHERE reason IS NOT NULL
