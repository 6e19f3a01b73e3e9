-- Modules with learners in common of which no two groups can both be attended.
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
), coming AS (
    SELECT * FROM lessons WHERE s >= TIMESTAMP '2025-11-12 12:00:00' AND s < e
), groups AS (
    SELECT DISTINCT module_id, a_id FROM (SELECT a_id, unnest(module_ids) AS module_id FROM activities) WHERE a_id IN (SELECT a_id FROM coming)
), clashes AS (
    SELECT DISTINCT x.a_id AS a, y.a_id AS b FROM coming x JOIN coming y ON x.a_id <> y.a_id AND x.s < y.e AND y.s < x.e
), state AS (
    SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1
), current AS (
    SELECT DISTINCT e_student, e_module FROM state WHERE e_status = '1'
), pairs AS (
    SELECT x.e_module AS m1, y.e_module AS m2, count(*) AS learners
    FROM current x JOIN current y ON x.e_student = y.e_student AND x.e_module < y.e_module GROUP BY ALL
)
SELECT m1 AS module_id_1, m2 AS module_id_2, learners FROM pairs
WHERE m1 IN (SELECT module_id FROM groups) AND m2 IN (SELECT module_id FROM groups)
  AND NOT EXISTS (
    SELECT 1 FROM groups g JOIN groups h ON g.module_id = m1 AND h.module_id = m2
    WHERE (g.a_id, h.a_id) NOT IN (SELECT (a, b) FROM clashes))
