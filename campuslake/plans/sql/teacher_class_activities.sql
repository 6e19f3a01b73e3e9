-- In-progress class assignments paired with every in-progress activity of the teacher.
WITH y AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
tc AS (
    SELECT ct.* FROM class_teachers ct, y
    WHERE ct.class_year = y.ay_startyear AND ct.from_date < TIMESTAMP '2025-11-12 12:00:00'
      AND ct.to_date >= TIMESTAMP '2025-11-12 12:00:00'
), act AS (
    SELECT a.* FROM activities a, y
    WHERE a.a_start < TIMESTAMP '2025-11-12 12:00:00' AND a.a_end >= TIMESTAMP '2025-11-12 12:00:00'
      AND (a.a_start BETWEEN y.ay_start AND y.ay_end OR a.a_end BETWEEN y.ay_start AND y.ay_end)
), ma AS (SELECT a_id, unnest(module_ids) AS m FROM activities)
SELECT tc.class_id, tc.staff_id, tc.from_date, tc.to_date, act.a_id AS activity_id, act.a_name AS activity_name,
       act.a_start AS activity_start, act.a_end AS activity_end, act.a_weekpattern AS activity_weekpattern
FROM tc
JOIN staff_activity sa ON sa.sa_activitystaff = tc.staff_id
LEFT JOIN ma ON ma.m = tc.class_id AND ma.a_id = sa.sa_activity
JOIN act ON act.a_id = sa.sa_activity
