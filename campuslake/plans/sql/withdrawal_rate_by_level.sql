-- Withdrawal share of finished course enrolments by year and level.
WITH cur AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1)
SELECT y.ay_startyear, e.e_level, count(*) AS finished, count(*) FILTER (WHERE e.e_status = '3') AS withdrawn,
       count(*) FILTER (WHERE e.e_status = '3') / count(*) AS withdrawal_rate
FROM cur e JOIN year_sessions y ON y.ht_half_term = 'AU1' AND e.e_start BETWEEN y.ay_start AND y.ay_end
WHERE e.e_type = 'CS' AND e.e_status IN ('2', '3')
GROUP BY y.ay_startyear, e.e_level
