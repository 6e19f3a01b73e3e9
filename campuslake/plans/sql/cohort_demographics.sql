-- Distinct cohort learners by gender label, age band and ethnic origin.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
c AS (
    SELECT DISTINCT l.student_id, g.vc_name AS StudentGender, substr(rtrim(l.ethnicity_description), 6) AS EthnicOrigin,
           year(DATE '2025-11-12') - year(l.dob)
             - CASE WHEN month(l.dob) > 11 OR (month(l.dob) = 11 AND day(l.dob) > 12) THEN 1 ELSE 0 END AS age
    FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    LEFT JOIN code_values g ON g.vc_domain = 'gender' AND g.vc_code = l.gender
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
)
SELECT StudentGender,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 16 THEN '<16' WHEN age <= 18 THEN '16-18'
            WHEN age <= 23 THEN '19-23' ELSE '24+' END AS age_band,
       EthnicOrigin, count(DISTINCT student_id) AS learners
FROM c GROUP BY ALL
