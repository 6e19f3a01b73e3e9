-- Modules with current learners and no timetabled activity.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT m.m_id, m.m_reference, m.m_name, count(DISTINCT e.e_student) AS learners
FROM modules m JOIN cur e ON e.e_module = m.m_id AND e.e_status = '1'
WHERE m.m_id NOT IN (SELECT unnest(module_ids) FROM activities)
GROUP BY m.m_id, m.m_reference, m.m_name
