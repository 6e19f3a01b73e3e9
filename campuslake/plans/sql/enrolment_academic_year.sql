-- Every current-state enrolment with each academic year holding its start.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT e.e_id, e.e_type, e.e_student, s.ay_startyear
FROM cur e JOIN year_sessions s ON s.ht_half_term = 'AU1' AND e.e_start BETWEEN s.ay_start AND s.ay_end
