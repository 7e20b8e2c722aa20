-- One profile row per player: six true section totals and three distinct key counts.
WITH a AS (SELECT uuid,
  sum(CASE WHEN section = 'mined' THEN stat_value END) AS m, sum(CASE WHEN section = 'killed' THEN stat_value END) AS k,
  sum(CASE WHEN section = 'crafted' THEN stat_value END) AS c, sum(CASE WHEN section = 'used' THEN stat_value END) AS u,
  sum(CASE WHEN section = 'dropped' THEN stat_value END) AS d, sum(CASE WHEN section = 'picked_up' THEN stat_value END) AS pu,
  count(DISTINCT CASE WHEN section = 'mined' THEN stat_key END) AS um,
  count(DISTINCT CASE WHEN section = 'killed' THEN stat_key END) AS uk,
  count(DISTINCT CASE WHEN section = 'crafted' THEN stat_key END) AS uc
  FROM stored_counters GROUP BY uuid)
SELECT p.uuid, p.name, p.first_seen, p.last_seen,
  CAST(coalesce(m, 0) AS DECIMAL(30,0)) AS total_blocks_mined, CAST(coalesce(k, 0) AS DECIMAL(30,0)) AS total_mobs_killed,
  CAST(coalesce(c, 0) AS DECIMAL(30,0)) AS total_items_crafted, CAST(coalesce(u, 0) AS DECIMAL(30,0)) AS total_items_used,
  CAST(coalesce(d, 0) AS DECIMAL(30,0)) AS total_items_dropped, CAST(coalesce(pu, 0) AS DECIMAL(30,0)) AS total_items_picked_up,
  CAST(coalesce(um, 0) AS BIGINT) AS unique_blocks_mined, CAST(coalesce(uk, 0) AS BIGINT) AS unique_mobs_killed,
  CAST(coalesce(uc, 0) AS BIGINT) AS unique_items_crafted
FROM player_registry p LEFT JOIN a ON a.uuid = p.uuid
