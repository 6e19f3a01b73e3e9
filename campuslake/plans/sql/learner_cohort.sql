-- Current-year funding records of current learners and applicants, with demographics.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1')
SELECT l.student_id AS StudentID, yr.ay_startyear AS AcademicYear, yr.yr_session_id AS SessionId,
       l.student_reference AS StudentReference, l.category AS StudentCategory, l.title AS Title,
       l.surname AS StudentSurname, l.first_name AS StudentForenames, l.preferred_name AS StudentPreferredName,
       l.nationality_description AS StudentNationality, l.pd_uniquelearnerno AS ULN,
       substr(rtrim(l.ethnicity_description), 6) AS EthnicOrigin,
       g.vc_name AS StudentGender, ge.vc_name AS StudentPreferredGender,
       l.previous_school AS PreviousSchoolName, l.dob AS DateOfBirth,
       CAST(year(DATE '2025-11-12') - year(l.dob)
            - CASE WHEN month(l.dob) > 11 OR (month(l.dob) = 11 AND day(l.dob) > 12) THEN 1 ELSE 0 END AS INTEGER) AS Age
FROM yr
JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
JOIN learners l ON l.student_id = p.spi_student
LEFT JOIN code_values g ON g.vc_domain = 'gender' AND g.vc_code = l.gender
LEFT JOIN code_values ge ON ge.vc_domain = 'genderexpression' AND ge.vc_code = l.gender_expression
WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
