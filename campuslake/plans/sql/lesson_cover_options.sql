-- Coming lessons without a current teacher, with those of the same module who have no lesson at that time.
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
), open_lessons AS (
    SELECT * FROM lessons WHERE s >= TIMESTAMP '2025-11-12 12:00:00'
      AND a_id NOT IN (SELECT a_id FROM links WHERE staff_id IN (SELECT staff_id FROM teachers))
), suited AS (
    SELECT DISTINCT mine.a_id, links.staff_id
    FROM taught mine JOIN taught other USING (module_id) JOIN links ON links.a_id = other.a_id
    WHERE links.staff_id IN (SELECT staff_id FROM teachers)
), free AS (
    SELECT o.a_id, o.s, o.e, c.staff_id FROM open_lessons o JOIN suited c USING (a_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM links k JOIN lessons b ON b.a_id = k.a_id
        WHERE k.staff_id = c.staff_id AND b.s < b.e AND o.s < o.e AND b.s < o.e AND o.s < b.e)
)
SELECT o.a_id AS activity_id, o.s AS lesson_start, o.e AS lesson_end, f.staff_id
FROM open_lessons o LEFT JOIN free f ON f.a_id = o.a_id AND f.s = o.s AND f.e = o.e
