-- Cohort learners with no qualifying course enrolment.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
coh AS (
    SELECT DISTINCT l.student_id, l.student_reference FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
),
crs AS (
    SELECT DISTINCT c.e_student
    FROM yr, cur c
    JOIN cur p ON p.e_id = c.e_parent
    JOIN modules cm ON cm.m_id = c.e_module
    JOIN modules pm ON pm.m_id = p.e_module
    JOIN year_sessions py ON py.ht_half_term = 'AU1' AND p.e_start BETWEEN py.ay_start AND py.ay_end
    WHERE c.e_type = 'CS' AND p.e_type = 'PR'
      AND (c.e_status = '1' OR (c.e_status = '2' AND c.e_start BETWEEN yr.ay_start AND yr.ay_end))
      AND (p.e_status = '1' OR (p.e_status = '2' AND p.e_start BETWEEN yr.ay_start AND yr.ay_end))
      AND (p.e_level <> 'TL' OR (p.e_level = 'TL' AND coalesce(c.ei_ilraimtype, '0') = '5'))
),
prog AS (
    SELECT DISTINCT e.e_student
    FROM cur e JOIN year_sessions s ON s.ht_half_term = 'AU1' AND e.e_start BETWEEN s.ay_start AND s.ay_end
    WHERE e.e_type = 'PR' AND e.e_status = '1'
)
SELECT coh.student_id AS StudentID, coh.student_reference AS StudentReference,
       coh.student_id IN (SELECT e_student FROM prog) AS has_programme
FROM coh
WHERE coh.student_id NOT IN (SELECT e_student FROM crs)
