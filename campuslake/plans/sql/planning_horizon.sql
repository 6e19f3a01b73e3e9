-- This week's Monday and the first and last slot dates of later weeks.
WITH wk AS (
    SELECT max(start_of_week) AS start_of_week
    FROM lesson_slots
    WHERE calendar_date = CAST(TIMESTAMP '2025-11-12 12:00:00' AS DATE)
), yr AS (
    SELECT max(ay_startyear) AS academic_year, max(ay_start) AS year_start
    FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'
)
SELECT wk.start_of_week,
       (SELECT CAST(min(calendar_date) AS TIMESTAMP) FROM lesson_slots s WHERE s.start_of_week > wk.start_of_week) AS from_date,
       (SELECT CAST(max(calendar_date) AS TIMESTAMP) FROM lesson_slots s WHERE s.start_of_week > wk.start_of_week) AS to_date,
       yr.academic_year, yr.year_start
FROM wk, yr
