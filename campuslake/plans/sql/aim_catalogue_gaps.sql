-- Aim references used by current enrolments that the aim catalogue lacks.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT ei_q02m02 AS aim_reference, count(*) AS enrolments, count(DISTINCT e_student) AS learners
FROM cur
WHERE ei_q02m02 IS NOT NULL
  AND ei_q02m02 NOT IN (SELECT vc_code FROM code_values WHERE vc_domain = 'learnaim')
GROUP BY ei_q02m02
