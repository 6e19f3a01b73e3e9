-- Staff with a teaching appointment that is open at the reporting moment.
WITH appt AS (
    SELECT staff_id, unnest(a_grades) AS grade, unnest(a_ends) AS a_end FROM staff
)
SELECT DISTINCT staff_id FROM appt
WHERE grade = 'TE' AND (a_end IS NULL OR a_end >= TIMESTAMP '2025-11-12 12:00:00')
