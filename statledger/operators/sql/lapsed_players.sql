-- Players not seen for more than 60 whole days.
WITH t AS (SELECT TIMESTAMP '2026-09-01 00:00:00' AS as_of), s AS (
  SELECT p.uuid, p.name, p.first_seen, p.last_seen,
         date_sub('day', p.first_seen, p.last_seen) AS days_active,
         date_sub('day', p.last_seen, t.as_of) AS days_since_active,
         CASE WHEN p.last_seen >= t.as_of - INTERVAL 7 DAY THEN 'Active'
              WHEN p.last_seen >= t.as_of - INTERVAL 30 DAY THEN 'Recent'
              WHEN p.last_seen >= t.as_of - INTERVAL 90 DAY THEN 'Inactive'
              ELSE 'Dormant' END AS activity_status
  FROM player_registry p, t)
SELECT * FROM s WHERE days_since_active > 60 ORDER BY last_seen DESC, uuid
