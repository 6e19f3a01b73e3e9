-- Learners holding two or more funding records for the current year.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1')
SELECT p.spi_student, count(*) AS records, count(DISTINCT p.spi_session) AS sessions,
       count(*) FILTER (WHERE p.spi_session <> yr.yr_session_id) AS wrong_session
FROM learner_periodic p JOIN yr ON p.spi_academicyear = yr.ay_startyear
GROUP BY p.spi_student
HAVING count(*) >= 2
