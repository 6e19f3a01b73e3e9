-- Distinct current activities and teachers per level group.
WITH teachers AS (
    SELECT DISTINCT staff_id FROM (SELECT staff_id, unnest(a_grades) AS g, unnest(a_ends) AS e FROM staff)
    WHERE g = 'TE' AND (e IS NULL OR e >= TIMESTAMP '2025-11-12 12:00:00')
), acts AS (
    SELECT a.* FROM activities a JOIN year_sessions y ON y.cy_offset = 0 AND y.ht_half_term = 'AU1'
        AND a.a_start BETWEEN y.ay_start AND y.ay_end
    WHERE a.a_end IS NULL OR a.a_end >= TIMESTAMP '2025-11-12 12:00:00'
), mods AS (
    SELECT a_id, unnest(CASE WHEN len(module_ids) > 0 THEN module_ids ELSE [NULL::BIGINT] END) AS m
    FROM activities
)
SELECT lv.vc_name AS level_group, count(DISTINCT a.a_id) AS activities, count(DISTINCT sa.sa_activitystaff) AS teachers
FROM acts a
JOIN staff_activity sa ON sa.sa_activity = a.a_id
JOIN teachers t ON t.staff_id = sa.sa_activitystaff
JOIN mods am ON am.a_id = a.a_id
LEFT JOIN modules m ON m.m_id = am.m
LEFT JOIN code_values lv ON lv.vc_domain = 'level' AND lv.vc_code = m.m_level
GROUP BY lv.vc_name
