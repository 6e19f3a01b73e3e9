-- Dated lessons of every activity's week pattern.
WITH a AS (
    SELECT a_id, a_start, a_end, a_weekpattern,
           CASE WHEN month(a_start) >= 8 THEN year(a_start) ELSE year(a_start) - 1 END AS y
    FROM activities WHERE a_start IS NOT NULL AND a_end IS NOT NULL AND a_weekpattern IS NOT NULL
), w AS (
    SELECT a.*, unnest(range(length(a_weekpattern))) AS i FROM a
), d AS (
    SELECT a_id, a_start, a_end,
           make_date(y, 8, 1) - CAST(isodow(make_date(y, 8, 1)) - 1 AS INTEGER) + CAST(7 * i + isodow(a_start) - 1 AS INTEGER) AS day
    FROM w WHERE substr(a_weekpattern, CAST(i + 1 AS INTEGER), 1) = '1'
)
SELECT a_id,
       CAST(day AS TIMESTAMP) + (a_start - CAST(CAST(a_start AS DATE) AS TIMESTAMP)) AS mapped_date,
       make_timestamp(year(day), month(day), day(day), hour(a_end), minute(a_end), 0) AS mapped_end
FROM d
WHERE day BETWEEN CAST(a_start AS DATE) AND CAST(a_end AS DATE)
