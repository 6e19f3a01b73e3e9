-- Qualifying course enrolments with their programme enrolment, modules and offsets.
WITH yr AS (SELECT * FROM year_sessions WHERE cy_offset = 0 AND ht_half_term = 'AU1'),
cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1),
sess AS (SELECT yr_session_id, min(ay_startyear) AS course_year FROM year_sessions GROUP BY yr_session_id)
SELECT c.e_student AS StudentID, c.e_id AS course_enrolment_id, p.e_id AS programme_enrolment_id,
       pm.m_id AS ProgrammeId, pm.m_name AS ProgrammeModuleName, pm.m_reference AS ProgrammeModuleReference,
       pm.m_start AS ProgrammeStart, pm.m_end AS ProgrammeEnd, p.ei_q18m06 AS ProgActualEnd,
       cm.m_id AS CourseId, cm.m_name AS CourseModuleName, cm.m_reference AS CourseModuleReference,
       cm.m_start AS CourseStart, cm.m_end AS CourseEnd,
       py.ay_startyear AS prog_start_year, sess.course_year,
       CAST(py.ay_startyear - sess.course_year AS INTEGER) AS prog_offset,
       CAST(date_diff('day', CAST(c.e_start AS DATE), CAST(c.e_end AS DATE)) AS INTEGER) AS enrolment_days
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
