-- Current T-Level programme enrolments without this year's planned-hours return.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT e.e_id, e.e_student, e.ph_start, e.ph_hours,
       CASE WHEN e.ph_start IS NULL OR NOT (e.ph_start BETWEEN yr.ay_start AND yr.ay_end) THEN 'no_current_return'
            ELSE 'no_hours' END AS problem
FROM cur e, yr
WHERE e.e_type = 'PR' AND e.e_level = 'TL' AND e.e_status = '1'
  AND (e.ph_start IS NULL OR NOT (e.ph_start BETWEEN yr.ay_start AND yr.ay_end) OR e.ph_hours IS NULL)
