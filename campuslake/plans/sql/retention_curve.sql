-- Kaplan-Meier estimate of the share of course enrolments retained, by programme level.
WITH state AS (
    SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC) = 1
), courses AS (
    SELECT e_level, CAST(e_start AS DATE) AS began, e_status = '3' AND CAST(ei_q18m06 AS DATE) <= DATE '2025-11-12' AS withdrew,
           CASE WHEN e_status = '1' THEN DATE '2025-11-12' ELSE least(CAST(ei_q18m06 AS DATE), DATE '2025-11-12') END AS last
    FROM state
    WHERE e_type = 'CS' AND e_start <= TIMESTAMP '2025-11-12 12:00:00'
      AND (e_status = '1' OR (e_status IN ('2', '3') AND CAST(ei_q18m06 AS DATE) >= CAST(e_start AS DATE)))
), events AS (
    SELECT e_level, last - began AS days, count(*) AS withdrawn FROM courses WHERE withdrew GROUP BY ALL
), risks AS (
    SELECT v.*, (SELECT count(*) FROM courses c WHERE c.e_level IS NOT DISTINCT FROM v.e_level AND c.last - c.began >= v.days) AS at_risk
    FROM events v
)
SELECT e_level, CAST(days AS INTEGER) AS days, at_risk, withdrawn,
       product(1 - withdrawn / at_risk) OVER (PARTITION BY e_level ORDER BY days) AS retained
FROM risks
