-- Per (uuid, section) present: name, exact total, distinct keys, last update.
WITH a AS (SELECT uuid, section, CAST(sum(stat_value) AS DECIMAL(30,0)) AS total,
                  CAST(count(DISTINCT stat_key) AS BIGINT) AS key_count, max(updated_at) AS last_updated
           FROM stored_counters GROUP BY uuid, section)
SELECT a.uuid, a.section, p.name, a.total, a.key_count, a.last_updated
FROM a LEFT JOIN player_registry p ON p.uuid = a.uuid
