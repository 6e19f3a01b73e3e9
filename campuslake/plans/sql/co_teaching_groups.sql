-- Teachers grouped by shared activities, directly or through colleagues.
WITH RECURSIVE links AS (
    SELECT DISTINCT sa_activitystaff AS s, sa_activity AS a FROM staff_activity
    WHERE sa_activitystaff IN (SELECT staff_id FROM staff)
), pairs AS (
    SELECT DISTINCT l1.s AS x, l2.s AS y FROM links l1 JOIN links l2 ON l1.a = l2.a
), reach(x, y) AS (
    SELECT x, y FROM pairs
    UNION
    SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x
)
SELECT x AS staff_id, min(y) AS group_id, count(DISTINCT y) AS group_size
FROM reach GROUP BY x
