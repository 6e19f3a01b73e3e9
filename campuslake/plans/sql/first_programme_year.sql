-- Earliest academic year of each cohort learner's current programme enrolments.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
ids AS (
    SELECT DISTINCT l.student_id FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
)
SELECT e.e_student AS StudentID, min(s.ay_startyear) AS startYear,
       CAST(min(s.ay_startyear) - (SELECT ay_startyear FROM yr) AS INTEGER) AS student_offset
FROM cur e
JOIN ids ON ids.student_id = e.e_student
JOIN year_sessions s ON s.ht_half_term = 'AU1' AND e.e_start BETWEEN s.ay_start AND s.ay_end
WHERE e.e_type = 'PR' AND e.e_status = '1'
GROUP BY e.e_student
