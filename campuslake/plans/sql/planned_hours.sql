-- Six planned-hours measures per qualifying course enrolment.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
rows AS (
    SELECT c.e_id, p.e_level, py.ay_startyear AS psy, yr.ay_startyear AS cy,
           CASE WHEN p.ph_start BETWEEN yr.ay_start AND yr.ay_end THEN coalesce(p.ph_hours, 0) ELSE 0 END AS t,
           pm.mi_planlearnhoursyear1 AS p1, cm.mi_planlearnhoursyear1 AS c1,
           pm.mi_planlearnhoursyear2 AS p2, cm.mi_planlearnhoursyear2 AS c2,
           pm.mi_planothhoursyear1 AS po1, cm.mi_planothhoursyear1 AS co1,
           pm.mi_planothhoursyear2 AS po2, cm.mi_planothhoursyear2 AS co2,
           cm.mi_ilrplanlearnhours AS cl, pm.mi_ilrplaneephours AS pe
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
SELECT e_id AS course_enrolment_id,
       CAST(trunc(CASE WHEN e_level = 'TL' THEN t ELSE coalesce(cl, 0) END) AS INTEGER) AS ILRPlannedLearningHours,
       CAST(trunc(CASE WHEN e_level = 'TL' THEN (CASE WHEN psy = cy THEN t ELSE 0 END)
                       WHEN coalesce(p1, 0) > 0 THEN p1 ELSE coalesce(c1, 0) END) AS INTEGER) AS PLHYear1,
       CAST(trunc(CASE WHEN e_level = 'TL' THEN (CASE WHEN psy < cy THEN t ELSE 0 END)
                       WHEN coalesce(p2, 0) > 0 THEN p2 ELSE coalesce(c2, 0) END) AS INTEGER) AS PLHYear2,
       CAST(trunc(coalesce(pe, 0)) AS INTEGER) AS ILRPlannedEmployabilityEnrichmentAndPastoralHours,
       CAST(trunc(CASE WHEN coalesce(po1, 0) > 0 THEN po1 ELSE coalesce(co1, 0) END) AS INTEGER) AS EEPHoursYear1,
       CAST(trunc(CASE WHEN coalesce(po2, 0) > 0 THEN po2 ELSE coalesce(co2, 0) END) AS INTEGER) AS EEPHoursYear2
FROM rows
