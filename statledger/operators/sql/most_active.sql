-- Players seen in the last 30 days, most recent first.
WITH t AS (SELECT TIMESTAMP '2026-09-01 00:00:00' AS as_of)
SELECT p.uuid, p.name, p.last_seen,
       date_sub('hour', p.last_seen, t.as_of) AS hours_since_active,
       date_sub('day', p.first_seen, p.last_seen) AS days_active
FROM player_registry p, t
WHERE p.last_seen >= t.as_of - INTERVAL 30 DAY
ORDER BY p.last_seen DESC, p.uuid
