-- Planned hours of each learner's course rows spread over three study years.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
ids AS (
    SELECT DISTINCT l.student_id FROM yr
    JOIN learner_periodic p ON p.spi_academicyear = yr.ay_startyear AND p.spi_session = yr.yr_session_id
    JOIN learners l ON l.student_id = p.spi_student
    WHERE l.category NOT IN ('IAP', 'TEST', 'APR', 'BDU', 'PRO') AND l.student_status IN ('0', '1')
),
fpy AS (
    SELECT e.e_student AS sid, min(s.ay_startyear) - (SELECT ay_startyear FROM yr) AS s
    FROM cur e JOIN ids ON ids.student_id = e.e_student
    JOIN year_sessions s ON s.ht_half_term = 'AU1' AND e.e_start BETWEEN s.ay_start AND s.ay_end
    WHERE e.e_type = 'PR' AND e.e_status = '1'
    GROUP BY e.e_student
),
sess AS (SELECT yr_session_id, min(ay_startyear) AS course_year FROM year_sessions GROUP BY yr_session_id),
crs AS (
    SELECT c.e_student AS sid, c.e_id, py.ay_startyear - sess.course_year AS o,
           CAST(trunc(CASE WHEN p.e_level = 'TL' THEN
                    (CASE WHEN py.ay_startyear = yr.ay_startyear AND p.ph_start BETWEEN yr.ay_start AND yr.ay_end
                          THEN coalesce(p.ph_hours, 0) ELSE 0 END)
                WHEN coalesce(pm.mi_planlearnhoursyear1, 0) > 0 THEN pm.mi_planlearnhoursyear1
                ELSE coalesce(cm.mi_planlearnhoursyear1, 0) END) AS INTEGER) AS y1,
           CAST(trunc(CASE WHEN p.e_level = 'TL' THEN
                    (CASE WHEN py.ay_startyear < yr.ay_startyear AND p.ph_start BETWEEN yr.ay_start AND yr.ay_end
                          THEN coalesce(p.ph_hours, 0) ELSE 0 END)
                WHEN coalesce(pm.mi_planlearnhoursyear2, 0) > 0 THEN pm.mi_planlearnhoursyear2
                ELSE coalesce(cm.mi_planlearnhoursyear2, 0) END) AS INTEGER) AS y2,
           CAST(trunc(CASE WHEN coalesce(pm.mi_planothhoursyear1, 0) > 0 THEN pm.mi_planothhoursyear1
                ELSE coalesce(cm.mi_planothhoursyear1, 0) END) AS INTEGER) AS e1,
           CAST(trunc(CASE WHEN coalesce(pm.mi_planothhoursyear2, 0) > 0 THEN pm.mi_planothhoursyear2
                ELSE coalesce(cm.mi_planothhoursyear2, 0) END) AS INTEGER) AS e2
    FROM yr, cur c
    JOIN cur p ON p.e_id = c.e_parent
    JOIN modules cm ON cm.m_id = c.e_module
    JOIN modules pm ON pm.m_id = p.e_module
    JOIN year_sessions py ON py.ht_half_term = 'AU1' AND p.e_start BETWEEN py.ay_start AND py.ay_end
    LEFT JOIN sess ON sess.yr_session_id = cm.m_modulesession
    WHERE c.e_type = 'CS' AND p.e_type = 'PR'
      AND (c.e_status = '1' OR (c.e_status = '2' AND c.e_start BETWEEN yr.ay_start AND yr.ay_end))
      AND (p.e_status = '1' OR (p.e_status = '2' AND p.e_start BETWEEN yr.ay_start AND yr.ay_end))
      AND (p.e_level <> 'TL' OR (p.e_level = 'TL' AND coalesce(c.ei_ilraimtype, '0') = '5'))
)
SELECT f.sid AS StudentID, c.e_id AS course_enrolment_id,
       CAST(CASE WHEN c.o = f.s THEN c.y1 ELSE 0 END AS INTEGER) AS adj_PLH1,
       CAST(CASE WHEN f.s < 0 THEN (CASE WHEN c.o = 0 THEN c.y1 ELSE c.y2 END) ELSE 0 END AS INTEGER) AS adj_PLH2,
       CAST(CASE WHEN f.s < -1 THEN (CASE WHEN c.o = 0 THEN c.y1 ELSE c.y2 END) ELSE 0 END AS INTEGER) AS adj_PLH3,
       CAST(CASE WHEN c.o = f.s THEN c.e1 ELSE 0 END AS INTEGER) AS adj_EEP1,
       CAST(CASE WHEN f.s < 0 THEN (CASE WHEN c.o = 0 THEN c.e1 ELSE c.e2 END) ELSE 0 END AS INTEGER) AS adj_EEP2,
       CAST(CASE WHEN f.s < -1 THEN (CASE WHEN c.o = 0 THEN c.e1 ELSE c.e2 END) ELSE 0 END AS INTEGER) AS adj_EEP3
FROM fpy f LEFT JOIN crs c ON c.sid = f.sid
