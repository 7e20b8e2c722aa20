-- The 10 players with the largest exact total of section mined; NULL totals last, ties by uuid.
WITH a AS (SELECT uuid, CAST(sum(stat_value) AS DECIMAL(30,0)) AS total, count(DISTINCT stat_key) AS keys
           FROM stored_counters WHERE section = 'mined' GROUP BY uuid)
SELECT p.name, a.total AS total_blocks_mined, CAST(a.keys AS BIGINT) AS unique_blocks, p.last_seen
FROM a JOIN player_registry p ON p.uuid = a.uuid
ORDER BY a.total DESC NULLS LAST, a.uuid
LIMIT 10
