-- Learning aim of each course enrolment, preferring the programme's catalogued aim.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
aims AS (SELECT vc_code, vc_name, vc_extra FROM code_values WHERE vc_domain = 'learnaim')
SELECT c.e_id AS course_enrolment_id,
       CASE WHEN pa.vc_code IS NOT NULL THEN pa.vc_code WHEN ca.vc_code IS NOT NULL THEN ca.vc_code END
           AS A09Q02M02LearningAimReference,
       pa.vc_extra AS LearningAimAwardingOrganisationCode,
       CASE WHEN pa.vc_code IS NOT NULL THEN cm.m_name WHEN ca.vc_code IS NOT NULL THEN ca.vc_name ELSE cm.m_name END
           AS LearningAimTitle,
       coalesce(pm.m_name, cm.m_name) AS ModuleName
FROM yr, cur c
JOIN cur p ON p.e_id = c.e_parent
JOIN modules cm ON cm.m_id = c.e_module
JOIN modules pm ON pm.m_id = p.e_module
JOIN year_sessions py ON py.ht_half_term = 'AU1' AND p.e_start BETWEEN py.ay_start AND py.ay_end
LEFT JOIN aims pa ON pa.vc_code = p.ei_q02m02
LEFT JOIN aims ca ON ca.vc_code = c.ei_q02m02
WHERE c.e_type = 'CS' AND p.e_type = 'PR'
  AND (c.e_status = '1' OR (c.e_status = '2' AND c.e_start BETWEEN yr.ay_start AND yr.ay_end))
  AND (p.e_status = '1' OR (p.e_status = '2' AND p.e_start BETWEEN yr.ay_start AND yr.ay_end))
  AND (p.e_level <> 'TL' OR (p.e_level = 'TL' AND coalesce(c.ei_ilraimtype, '0') = '5'))
