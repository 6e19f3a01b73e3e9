-- Applicants per application year and how many started a programme that year.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
, apps AS (
    SELECT CAST(substr(sc_reference1, 1, 4) AS INTEGER) AS y, sc_customstudent AS s
    FROM learner_custom WHERE sc_type = 'App' AND regexp_matches(sc_reference1, '^[0-9]{4}/')
), started AS (
    SELECT DISTINCT e.e_student AS s, y.ay_startyear AS y
    FROM cur e JOIN year_sessions y ON y.ht_half_term = 'AU1' AND e.e_start BETWEEN y.ay_start AND y.ay_end
    WHERE e.e_type = 'PR'
)
SELECT a.y AS application_year, count(*) AS applications, count(DISTINCT a.s) AS applicants,
       count(DISTINCT CASE WHEN st.s IS NOT NULL THEN a.s END) AS enrolled
FROM apps a LEFT JOIN started st ON st.s = a.s AND st.y = a.y
GROUP BY a.y
