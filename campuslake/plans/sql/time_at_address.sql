-- Days at the current address of each cohort learner.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cohort AS (
    SELECT DISTINCT l.* FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
),
addr AS (
    SELECT student_id, a_name, a_reference, a_start,
           CASE WHEN a_audit_inserts IS NULL OR len(a_audit_inserts) = 0 THEN [NULL::TIMESTAMP] ELSE a_audit_inserts END AS ins
    FROM cohort
    WHERE p_personaddress IS NOT NULL AND (a_end IS NULL OR a_end >= TIMESTAMP '2025-11-12 12:00:00')
),
flat AS (SELECT student_id, a_name, a_reference, a_start, unnest(ins) AS ins FROM addr)
SELECT student_id AS StudentID, a_name, a_reference,
       CAST(max(date_diff('day', CAST(coalesce(a_start, ins) AS DATE), DATE '2025-11-12')) AS INTEGER) AS TimeAtAddress
FROM flat
GROUP BY student_id, a_name, a_reference
