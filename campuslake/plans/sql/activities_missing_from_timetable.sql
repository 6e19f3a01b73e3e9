-- Unfinished activities of this year that no slot of the teacher timetable shows.
WITH a AS (
    SELECT *, CASE WHEN month(a_start) >= 8 THEN year(a_start) ELSE year(a_start) - 1 END AS y
    FROM activities WHERE a_end IS NOT NULL AND a_weekpattern IS NOT NULL
), w AS (
    SELECT a.*, unnest(range(length(a_weekpattern))) AS i FROM a
), d AS (
    SELECT a_id, a_start, a_end,
           make_date(y, 8, 1) - CAST(isodow(make_date(y, 8, 1)) - 1 AS INTEGER) + CAST(7 * i + isodow(a_start) - 1 AS INTEGER) AS day
    FROM w WHERE substr(a_weekpattern, CAST(i + 1 AS INTEGER), 1) = '1'
), lessons AS (
    SELECT DISTINCT a_id, CAST(day AS TIMESTAMP) + (a_start - CAST(CAST(a_start AS DATE) AS TIMESTAMP)) AS s,
           make_timestamp(year(day), month(day), day(day), hour(a_end), minute(a_end), 0) AS e
    FROM d WHERE day BETWEEN CAST(a_start AS DATE) AND CAST(a_end AS DATE)
), h AS (
    SELECT y.ay_start, y.ay_end, w.monday,
           (SELECT min(calendar_date) FROM lesson_slots WHERE start_of_week > w.monday) AS first_day,
           (SELECT max(calendar_date) FROM lesson_slots WHERE start_of_week > w.monday) AS last_day
    FROM (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1') y,
         (SELECT max(start_of_week) AS monday FROM lesson_slots WHERE calendar_date = DATE '2025-11-12') w
), shown AS (
    SELECT DISTINCT l.a_id FROM lessons l, h, lesson_slots x
    WHERE x.start_of_week >= monday
      AND ((l.s >= start_time AND l.s < end_time) OR (l.e > start_time AND l.e < end_time) OR (l.s < start_time AND l.e > end_time))
), reasons AS (
    SELECT a_id AS activity_id, a_reference,
           CASE WHEN a_end IS NULL THEN 'no_end'
                WHEN first_day IS NULL OR a_end <= first_day THEN 'ends_too_soon'
                WHEN a_start > last_day THEN 'starts_too_late'
                WHEN a_weekpattern IS NULL THEN 'no_pattern'
                WHEN a_id NOT IN (SELECT a_id FROM lessons) THEN 'no_lessons'
                WHEN a_id NOT IN (SELECT sa_activity FROM staff_activity WHERE sa_activitystaff IN (SELECT staff_id FROM staff)) THEN 'no_known_staff'
                WHEN a_id NOT IN (SELECT a_id FROM shown) THEN 'no_slot' END AS reason
    FROM activities, h
    WHERE a_start > ay_start AND a_start <= ay_end AND (a_end IS NULL OR a_end >= TIMESTAMP '2025-11-12 12:00:00')
)
SELECT * FROM reasons WHERE reason IS NOT NULL
