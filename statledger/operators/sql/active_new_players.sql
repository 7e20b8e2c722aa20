-- New players of the last 30 days also seen in the last 7 days.
WITH t AS (SELECT TIMESTAMP '2026-09-01 00:00:00' AS as_of)
SELECT p.uuid, p.name, p.first_seen,
       date_sub('day', p.first_seen, t.as_of) AS days_since_joined,
       p.last_seen, 'Active' AS status
FROM player_registry p, t
WHERE p.first_seen >= t.as_of - INTERVAL 30 DAY AND p.last_seen >= t.as_of - INTERVAL 7 DAY
ORDER BY p.first_seen DESC, p.uuid
