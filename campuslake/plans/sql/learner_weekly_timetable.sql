-- Lessons and hours per learner and week from their current modules' activities.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
a AS (
    SELECT a_id, a_start, a_end, a_weekpattern, module_ids,
           CASE WHEN month(a_start) >= 8 THEN year(a_start) ELSE year(a_start) - 1 END AS y
    FROM activities WHERE a_start IS NOT NULL AND a_end IS NOT NULL AND a_weekpattern IS NOT NULL
), w AS (SELECT a.*, unnest(range(length(a_weekpattern))) AS i FROM a),
d AS (
    SELECT a_id, a_start, a_end,
           make_date(y, 8, 1) - CAST(isodow(make_date(y, 8, 1)) - 1 AS INTEGER) + CAST(7 * i + isodow(a_start) - 1 AS INTEGER) AS day
    FROM w WHERE substr(a_weekpattern, CAST(i + 1 AS INTEGER), 1) = '1'
), lessons AS (
    SELECT DISTINCT a_id, CAST(day AS TIMESTAMP) + (a_start - CAST(CAST(a_start AS DATE) AS TIMESTAMP)) AS mapped_date,
           make_timestamp(year(day), month(day), day(day), hour(a_end), minute(a_end), 0) AS mapped_end
    FROM d WHERE day BETWEEN CAST(a_start AS DATE) AND CAST(a_end AS DATE)
      AND day IN (SELECT calendar_date FROM lesson_slots)
), lm AS (SELECT DISTINCT e_student, e_module FROM cur WHERE e_status = '1'),
am AS (SELECT DISTINCT a_id, unnest(module_ids) AS m FROM activities),
la AS (SELECT DISTINCT lm.e_student, am.a_id FROM lm JOIN am ON am.m = lm.e_module)
SELECT la.e_student, CAST(l.mapped_date AS DATE) - CAST(isodow(l.mapped_date) - 1 AS INTEGER) AS week_start,
       count(*) AS lessons, sum(greatest(epoch(l.mapped_end - l.mapped_date) / 3600.0, 0.0)) AS hours
FROM la JOIN lessons l ON l.a_id = la.a_id
GROUP BY ALL
