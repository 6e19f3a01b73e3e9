-- Status changes between consecutive distinct versions of each enrolment.
WITH v AS (SELECT DISTINCT e_id, e_modified, e_status FROM enrolments),
p AS (SELECT e_id, lag(e_status) OVER w AS from_status, e_status AS to_status, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY e_id ORDER BY e_modified))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT e_id) AS enrolments
FROM p WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
