-- Players seen within the last 7 days.
WITH t AS (SELECT TIMESTAMP '2026-09-01 00:00:00' AS as_of)
SELECT p.uuid, p.name, p.first_seen, p.last_seen,
       date_sub('day', p.first_seen, p.last_seen) AS days_active,
       date_sub('day', p.last_seen, t.as_of) AS days_since_active,
       'Active' AS activity_status
FROM player_registry p, t
WHERE p.last_seen >= t.as_of - INTERVAL 7 DAY
