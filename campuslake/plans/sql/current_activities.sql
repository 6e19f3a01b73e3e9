-- Activities in progress that start or end within the current year.
SELECT a.a_id AS activity_id, a.a_reference AS activity_ref, a.a_name AS activity_name,
       a.a_start AS activity_start, a.a_end AS activity_end, a.a_weekpattern AS activity_weekpattern
FROM activities a JOIN year_sessions y ON y.cy_offset = 0 AND y.ht_half_term = 'AU1'
WHERE a.a_start < TIMESTAMP '2025-11-12 12:00:00' AND a.a_end >= TIMESTAMP '2025-11-12 12:00:00'
  AND (a.a_start BETWEEN y.ay_start AND y.ay_end OR a.a_end BETWEEN y.ay_start AND y.ay_end)
