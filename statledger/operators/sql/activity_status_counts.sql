-- Registry rows per activity bucket, all four buckets listed.
WITH t AS (SELECT TIMESTAMP '2026-09-01 00:00:00' AS as_of),
b(activity_status) AS (VALUES ('Active'), ('Recent'), ('Inactive'), ('Dormant')),
s AS (SELECT CASE WHEN p.last_seen >= t.as_of - INTERVAL 7 DAY THEN 'Active'
                  WHEN p.last_seen >= t.as_of - INTERVAL 30 DAY THEN 'Recent'
                  WHEN p.last_seen >= t.as_of - INTERVAL 90 DAY THEN 'Inactive'
                  ELSE 'Dormant' END AS activity_status
      FROM player_registry p, t)
SELECT b.activity_status, CAST(count(s.activity_status) AS BIGINT) AS players
FROM b LEFT JOIN s ON s.activity_status = b.activity_status
GROUP BY b.activity_status
