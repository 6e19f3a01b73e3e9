-- Class assignments of the current year in progress at the reporting moment.
SELECT ct.class_id, ct.staff_id, ct.from_date, ct.to_date
FROM class_teachers ct JOIN year_sessions y ON y.cy_offset = 0 AND y.ht_half_term = 'AU1' AND ct.class_year = y.ay_startyear
WHERE ct.from_date < TIMESTAMP '2025-11-12 12:00:00' AND ct.to_date >= TIMESTAMP '2025-11-12 12:00:00'
