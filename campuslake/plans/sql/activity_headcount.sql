-- Current learners per timetabled activity and counted module.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
wk AS (SELECT max(start_of_week) AS sow FROM lesson_slots WHERE calendar_date = DATE '2025-11-12'),
hz AS (
    SELECT CAST(min(s.calendar_date) AS TIMESTAMP) AS from_date, CAST(max(s.calendar_date) AS TIMESTAMP) AS to_date
    FROM lesson_slots s, wk WHERE s.start_of_week > wk.sow
),
qa AS (
    SELECT ac.a_id, ac.a_start, ac.a_end, ac.a_weekpattern,
           CASE WHEN month(ac.a_start) >= 8 THEN year(ac.a_start) ELSE year(ac.a_start) - 1 END AS y
    FROM activities ac, yr, hz
    WHERE ac.a_start > yr.ay_start AND ac.a_end > hz.from_date AND ac.a_start <= hz.to_date
      AND ac.a_weekpattern IS NOT NULL
),
qw AS (SELECT qa.*, unnest(range(length(a_weekpattern))) AS i FROM qa),
qd AS (
    SELECT a_id, a_start, a_end,
           make_date(y, 8, 1) - CAST(isodow(make_date(y, 8, 1)) - 1 AS INTEGER) + CAST(7 * i + isodow(a_start) - 1 AS INTEGER) AS day
    FROM qw WHERE substr(a_weekpattern, CAST(i + 1 AS INTEGER), 1) = '1'
),
lessons AS (
    SELECT a_id, CAST(day AS TIMESTAMP) + (a_start - CAST(CAST(a_start AS DATE) AS TIMESTAMP)) AS mapped_date,
           make_timestamp(year(day), month(day), day(day), hour(a_end), minute(a_end), 0) AS mapped_end
    FROM qd WHERE day BETWEEN CAST(a_start AS DATE) AND CAST(a_end AS DATE)
),
occ AS (
    SELECT l.a_id AS activity_id, sa.sa_activitystaff AS staff_id, l.mapped_date AS activity_time, l.mapped_end AS activity_end
    FROM lessons l JOIN staff_activity sa ON sa.sa_activity = l.a_id
    WHERE sa.sa_activitystaff IN (SELECT staff_id FROM staff)
),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
, am AS (SELECT DISTINCT a_id AS activity_id, unnest(module_ids) AS module_id FROM activities
         WHERE a_id IN (SELECT activity_id FROM occ))
SELECT am.activity_id, am.module_id, CAST(count(DISTINCT e.e_student) AS INTEGER) AS no_of_students
FROM am JOIN modules m ON m.m_id = am.module_id
JOIN cur e ON e.e_module = am.module_id AND e.e_status = '1'
GROUP BY am.activity_id, am.module_id
