-- Staff whose appointment lists differ in length.
SELECT staff_id, len(a_grades) AS grades, len(a_starts) AS starts, len(a_ends) AS ends
FROM staff
WHERE NOT (len(a_grades) = len(a_starts) AND len(a_starts) = len(a_ends))
