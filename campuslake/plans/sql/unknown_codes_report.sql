-- Codes used on learner, custom and module records but absent from their code list.
WITH used AS (
    SELECT 'gender' AS domain, gender AS code FROM learners
    UNION ALL SELECT 'genderexpression', gender_expression FROM learners
    UNION ALL SELECT 'studentcode1', sc_code1 FROM learner_custom WHERE sc_type = 'AddApp'
    UNION ALL SELECT 'studentcode5', sc_code5 FROM learner_custom WHERE sc_type = 'AddApp'
    UNION ALL SELECT 'studentcode6', sc_code6 FROM learner_custom WHERE sc_type = 'AddApp'
    UNION ALL SELECT 'studentcode7', sc_code7 FROM learner_custom WHERE sc_type = 'AddApp'
    UNION ALL SELECT 'studentcode8', sc_code8 FROM learner_custom WHERE sc_type = 'AddApp'
    UNION ALL SELECT 'level', m_level FROM modules
)
SELECT u.domain, u.code, count(*) AS rows
FROM used u
WHERE u.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_values c WHERE c.vc_domain = u.domain AND c.vc_code = u.code)
GROUP BY u.domain, u.code
