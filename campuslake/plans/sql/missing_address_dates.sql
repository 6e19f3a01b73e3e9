-- Cohort learners whose current address has no start date and no insert time.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cohort AS (
    SELECT DISTINCT l.student_id, l.student_reference, l.p_personaddress, l.a_name, l.a_reference, l.a_start, l.a_end,
           l.a_audit_inserts
    FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
)
SELECT student_id AS StudentID, student_reference AS StudentReference, a_name, a_reference
FROM cohort
WHERE p_personaddress IS NOT NULL AND (a_end IS NULL OR a_end >= TIMESTAMP '2025-11-12 12:00:00')
  AND a_start IS NULL
  AND (a_audit_inserts IS NULL OR len(list_filter(a_audit_inserts, lambda x: x IS NOT NULL)) = 0)
