-- The profile as summing after a six-way left join of the section tables on uuid gives it:
-- each section's true total times the player's row count (at least 1) in each of the other five.
WITH a AS (SELECT uuid,
  coalesce(sum(CASE WHEN section = 'mined' THEN stat_value END), 0) AS m,
  coalesce(sum(CASE WHEN section = 'killed' THEN stat_value END), 0) AS k,
  coalesce(sum(CASE WHEN section = 'crafted' THEN stat_value END), 0) AS c,
  coalesce(sum(CASE WHEN section = 'used' THEN stat_value END), 0) AS u,
  coalesce(sum(CASE WHEN section = 'dropped' THEN stat_value END), 0) AS d,
  coalesce(sum(CASE WHEN section = 'picked_up' THEN stat_value END), 0) AS pu,
  greatest(count(CASE WHEN section = 'mined' THEN 1 END), 1) AS nm,
  greatest(count(CASE WHEN section = 'killed' THEN 1 END), 1) AS nk,
  greatest(count(CASE WHEN section = 'crafted' THEN 1 END), 1) AS nc,
  greatest(count(CASE WHEN section = 'used' THEN 1 END), 1) AS nu,
  greatest(count(CASE WHEN section = 'dropped' THEN 1 END), 1) AS nd,
  greatest(count(CASE WHEN section = 'picked_up' THEN 1 END), 1) AS npu,
  count(DISTINCT CASE WHEN section = 'mined' THEN stat_key END) AS um,
  count(DISTINCT CASE WHEN section = 'killed' THEN stat_key END) AS uk,
  count(DISTINCT CASE WHEN section = 'crafted' THEN stat_key END) AS uc
  FROM stored_counters GROUP BY uuid)
SELECT p.uuid, p.name, p.first_seen, p.last_seen,
  CAST(coalesce(CAST(m AS HUGEINT) * nk * nc * nu * nd * npu, 0) AS DECIMAL(38,0)) AS total_blocks_mined,
  CAST(coalesce(CAST(k AS HUGEINT) * nm * nc * nu * nd * npu, 0) AS DECIMAL(38,0)) AS total_mobs_killed,
  CAST(coalesce(CAST(c AS HUGEINT) * nm * nk * nu * nd * npu, 0) AS DECIMAL(38,0)) AS total_items_crafted,
  CAST(coalesce(CAST(u AS HUGEINT) * nm * nk * nc * nd * npu, 0) AS DECIMAL(38,0)) AS total_items_used,
  CAST(coalesce(CAST(d AS HUGEINT) * nm * nk * nc * nu * npu, 0) AS DECIMAL(38,0)) AS total_items_dropped,
  CAST(coalesce(CAST(pu AS HUGEINT) * nm * nk * nc * nu * nd, 0) AS DECIMAL(38,0)) AS total_items_picked_up,
  CAST(coalesce(um, 0) AS BIGINT) AS unique_blocks_mined, CAST(coalesce(uk, 0) AS BIGINT) AS unique_mobs_killed,
  CAST(coalesce(uc, 0) AS BIGINT) AS unique_items_crafted
FROM player_registry p LEFT JOIN a ON a.uuid = p.uuid
