-- Planned hours and course counts per programme.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
ce AS (
    SELECT c.e_student AS sid, c.e_id AS cid, pm.m_id AS pid, cm.m_id AS mid, pm.m_level AS plevel,
           CAST(trunc(CASE WHEN p.e_level = 'TL' THEN
                    (CASE WHEN p.ph_start BETWEEN yr.ay_start AND yr.ay_end THEN coalesce(p.ph_hours, 0) ELSE 0 END)
                ELSE coalesce(cm.mi_ilrplanlearnhours, 0) END) AS INTEGER) AS plh,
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
           CAST(trunc(coalesce(pm.mi_ilrplaneephours, 0)) AS INTEGER) AS eep
    FROM yr, cur c
    JOIN cur p ON p.e_id = c.e_parent
    JOIN modules cm ON cm.m_id = c.e_module
    JOIN modules pm ON pm.m_id = p.e_module
    JOIN year_sessions py ON py.ht_half_term = 'AU1' AND p.e_start BETWEEN py.ay_start AND py.ay_end
    WHERE c.e_type = 'CS' AND p.e_type = 'PR'
      AND (c.e_status = '1' OR (c.e_status = '2' AND c.e_start BETWEEN yr.ay_start AND yr.ay_end))
      AND (p.e_status = '1' OR (p.e_status = '2' AND p.e_start BETWEEN yr.ay_start AND yr.ay_end))
      AND (p.e_level <> 'TL' OR (p.e_level = 'TL' AND coalesce(c.ei_ilraimtype, '0') = '5'))
)
SELECT pid AS ProgrammeId, count(DISTINCT sid) AS learners, count(*) AS courses,
       sum(plh) AS plh, sum(y1) AS plh_y1, sum(y2) AS plh_y2, sum(eep) AS eep
FROM ce GROUP BY pid
