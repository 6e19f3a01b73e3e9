-- Current learners and enrolments per module.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT m.m_id, count(DISTINCT e.e_student) AS learners, count(e.e_id) AS enrolments
FROM modules m LEFT JOIN cur e ON e.e_module = m.m_id AND e.e_status = '1'
GROUP BY m.m_id
