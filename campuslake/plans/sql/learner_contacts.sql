-- Label, conviction defaults, address, phones and next of kin of each cohort learner.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
ids AS (
    SELECT DISTINCT p.spi_student AS student_id FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
)
SELECT l.student_id AS StudentID,
       l.preferred_name || ' ' || l.surname || ' (' || l.student_reference || ')' AS StudentLabel,
       coalesce(l.s_criminalconvflag, 0) AS ConvictionFlag,
       coalesce(l.s_criminalconv, '') AS ConvictionDate,
       l.student_address AS StudentAddress, l.student_postcode AS StudentPostcode,
       l.email_address AS StudentCollegeEmail, l.home_email_address AS StudentEmailAddress,
       l.mobile_number AS StudentMobileNumber, l.student_home_phone AS StudentHomeNumber,
       l.nok_relationship AS NOK1_Relation, l.nok_first_name || ' ' || l.nok_surname AS NOK1_Name,
       l.nok_email AS NOK1_EmailAddress, l.nok_phone AS NOK1_Number,
       l.nok_address AS NOK1_PostalAddress, l.nok_postcode AS NOK1_Postcode,
       l.nok2_relationship AS NOK2_Relation, l.nok2_first_name || ' ' || l.nok2_surname AS NOK2_Name,
       l.nok2_email AS NOK2_EmailAddress, l.nok2_phone AS NOK2_Number,
       l.nok2_address AS NOK2_PostalAddress, l.nok2_postcode AS NOK2_Postcode
FROM learners l JOIN ids ON ids.student_id = l.student_id
WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
