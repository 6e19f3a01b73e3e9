-- Applications of cohort learners for the current academic year.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
ids AS (
    SELECT DISTINCT l.student_id FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
)
SELECT c.sc_customstudent AS StudentID, c.sc_id AS ApplicationId, c.sc_reference1 AS ApplicationReference
FROM learner_custom c JOIN ids ON ids.student_id = c.sc_customstudent, yr
WHERE c.sc_type = 'App' AND starts_with(c.sc_reference1, lpad(CAST(yr.ay_startyear AS VARCHAR), 4, '0'))
