-- Key values held by several distinct rows, and counts of rows with a NULL key, per keyed input.
WITH checks AS (
    SELECT 'year_sessions' AS table_name, concat_ws('|', ay_startyear, ht_half_term) AS key_value, count(*) AS rows
    FROM (SELECT DISTINCT * FROM year_sessions WHERE ay_startyear IS NOT NULL AND ht_half_term IS NOT NULL)
    GROUP BY ay_startyear, ht_half_term HAVING count(*) >= 2
    UNION ALL SELECT 'lesson_slots', concat_ws('|', strftime(calendar_date, '%Y-%m-%d'), lesson_num), count(*)
    FROM (SELECT DISTINCT * FROM lesson_slots WHERE calendar_date IS NOT NULL AND lesson_num IS NOT NULL)
    GROUP BY calendar_date, lesson_num HAVING count(*) >= 2
    UNION ALL SELECT 'code_values', concat_ws('|', vc_domain, vc_code), count(*)
    FROM (SELECT DISTINCT * FROM code_values WHERE vc_domain IS NOT NULL AND vc_code IS NOT NULL)
    GROUP BY vc_domain, vc_code HAVING count(*) >= 2
    UNION ALL SELECT 'learners', CAST(student_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM learners WHERE student_id IS NOT NULL) GROUP BY student_id HAVING count(*) >= 2
    UNION ALL SELECT 'learner_periodic', CAST(spi_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM learner_periodic WHERE spi_id IS NOT NULL) GROUP BY spi_id HAVING count(*) >= 2
    UNION ALL SELECT 'learner_custom', CAST(sc_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM learner_custom WHERE sc_id IS NOT NULL) GROUP BY sc_id HAVING count(*) >= 2
    UNION ALL SELECT 'modules', CAST(m_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM modules WHERE m_id IS NOT NULL) GROUP BY m_id HAVING count(*) >= 2
    UNION ALL SELECT 'staff', CAST(staff_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM staff WHERE staff_id IS NOT NULL) GROUP BY staff_id HAVING count(*) >= 2
    UNION ALL SELECT 'activities', CAST(a_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM activities WHERE a_id IS NOT NULL) GROUP BY a_id HAVING count(*) >= 2
    UNION ALL SELECT 'staff_activity', CAST(sa_id AS VARCHAR), count(*)
    FROM (SELECT DISTINCT * FROM staff_activity WHERE sa_id IS NOT NULL) GROUP BY sa_id HAVING count(*) >= 2
    UNION ALL SELECT 'enrolments', concat_ws('|', e_id, e_modified), count(*)
    FROM (SELECT DISTINCT * FROM enrolments WHERE e_id IS NOT NULL AND e_modified IS NOT NULL)
    GROUP BY e_id, e_modified HAVING count(*) >= 2
    UNION ALL SELECT 'year_sessions', NULL, count(*) FROM year_sessions WHERE ay_startyear IS NULL OR ht_half_term IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'lesson_slots', NULL, count(*) FROM lesson_slots WHERE calendar_date IS NULL OR lesson_num IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'code_values', NULL, count(*) FROM code_values WHERE vc_domain IS NULL OR vc_code IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'learners', NULL, count(*) FROM learners WHERE student_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'learner_periodic', NULL, count(*) FROM learner_periodic WHERE spi_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'learner_custom', NULL, count(*) FROM learner_custom WHERE sc_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'modules', NULL, count(*) FROM modules WHERE m_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'staff', NULL, count(*) FROM staff WHERE staff_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'activities', NULL, count(*) FROM activities WHERE a_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'staff_activity', NULL, count(*) FROM staff_activity WHERE sa_id IS NULL HAVING count(*) > 0
    UNION ALL SELECT 'enrolments', NULL, count(*) FROM enrolments WHERE e_id IS NULL OR e_modified IS NULL HAVING count(*) > 0
)
SELECT table_name, key_value, rows FROM checks
