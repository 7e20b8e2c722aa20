-- Per player, exact total and distinct keys of section killed (0 when none).
SELECT p.uuid, p.name,
       CAST(coalesce(sum(c.stat_value), 0) AS DECIMAL(30,0)) AS total_mobs_killed,
       CAST(count(DISTINCT c.stat_key) AS BIGINT) AS unique_mobs_killed
FROM player_registry p LEFT JOIN stored_counters c ON c.uuid = p.uuid AND c.section = 'killed'
GROUP BY p.uuid, p.name
