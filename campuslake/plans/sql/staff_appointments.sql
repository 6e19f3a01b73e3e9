-- One row per appointment of staff whose lists have equal lengths.
WITH ok AS (
    SELECT * FROM staff WHERE len(a_grades) = len(a_starts) AND len(a_starts) = len(a_ends)
), flat AS (
    SELECT staff_id, unnest(range(len(a_grades))) AS i, a_grades, a_starts, a_ends FROM ok
)
SELECT staff_id, CAST(i AS INTEGER) AS position, a_grades[i + 1] AS grade, a_starts[i + 1] AS a_start,
       a_ends[i + 1] AS a_end,
       (a_ends[i + 1] IS NULL OR a_ends[i + 1] >= TIMESTAMP '2025-11-12 12:00:00') AS is_open
FROM flat
