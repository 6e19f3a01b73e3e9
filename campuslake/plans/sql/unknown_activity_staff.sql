-- Teaching links to unknown staff or activities.
SELECT sa.sa_id, sa.sa_activity, sa.sa_activitystaff,
       CASE WHEN sa.sa_activitystaff NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff' ELSE 'unknown_activity' END AS problem
FROM staff_activity sa
WHERE sa.sa_activitystaff NOT IN (SELECT staff_id FROM staff) OR sa.sa_activity NOT IN (SELECT a_id FROM activities)
