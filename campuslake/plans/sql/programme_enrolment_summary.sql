-- Programme enrolments and learners by programme and status.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT e.e_module AS m_id, e.e_status, count(*) AS enrolments, count(DISTINCT e.e_student) AS learners
FROM cur e JOIN modules m ON m.m_id = e.e_module AND m.m_type = 'PR'
WHERE e.e_type = 'PR'
GROUP BY e.e_module, e.e_status
