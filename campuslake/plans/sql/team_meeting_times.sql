-- Times at which no current teacher of a module has a lesson, found by trying every end of a lesson.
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
), appt AS (
    SELECT staff_id, unnest(a_grades) AS grade, unnest(a_ends) AS a_end FROM staff
), teachers AS (
    SELECT DISTINCT staff_id FROM appt WHERE grade = 'TE' AND (a_end IS NULL OR a_end >= TIMESTAMP '2025-11-12 12:00:00')
), links AS (
    SELECT DISTINCT sa_activity AS a_id, sa_activitystaff AS staff_id FROM staff_activity
), taught AS (
    SELECT DISTINCT a_id, unnest(module_ids) AS module_id FROM activities
), y AS (
    SELECT TIMESTAMP '2025-11-12 12:00:00' AS lo, ay_end AS hi FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'
), members AS (
    SELECT DISTINCT module_id, staff_id FROM taught JOIN links USING (a_id) WHERE staff_id IN (SELECT staff_id FROM teachers)
), teams AS (
    SELECT module_id, count(*) AS teachers FROM members GROUP BY ALL HAVING count(*) > 1
), busy AS (
    SELECT DISTINCT module_id, greatest(s, lo) AS s, least(e, hi) AS e
    FROM members JOIN links USING (staff_id) JOIN lessons ON lessons.a_id = links.a_id, y WHERE s < e AND e > lo AND s < hi
), starts AS (
    SELECT module_id, lo AS t FROM teams, y UNION SELECT module_id, e FROM busy
), free AS (
    SELECT t.module_id, t.t AS free_from, coalesce(min(n.s), any_value(hi)) AS free_to
    FROM starts t CROSS JOIN y LEFT JOIN busy n ON n.module_id = t.module_id AND n.s >= t.t
    WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.module_id = t.module_id AND b.s <= t.t AND b.e > t.t)
    GROUP BY ALL
)
SELECT module_id, free_from, free_to, count(*) AS slots, teachers
FROM free JOIN teams USING (module_id) JOIN lesson_slots ON start_time >= free_from AND end_time <= free_to
GROUP BY ALL
