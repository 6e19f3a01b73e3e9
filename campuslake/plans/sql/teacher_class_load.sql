-- Classes and distinct current learners per teacher with in-progress assignments.
WITH y AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
tc AS (
    SELECT ct.* FROM class_teachers ct, y
    WHERE ct.class_year = y.ay_startyear AND ct.from_date < TIMESTAMP '2025-11-12 12:00:00'
      AND ct.to_date >= TIMESTAMP '2025-11-12 12:00:00'
)
SELECT tc.staff_id, count(DISTINCT tc.class_id) AS classes,
       count(DISTINCT e.e_student) AS learners
FROM tc LEFT JOIN cur e ON e.e_module = tc.class_id AND e.e_status = '1'
GROUP BY tc.staff_id
