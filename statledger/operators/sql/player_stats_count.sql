-- Distinct keys per player in eight sections.
WITH k AS (SELECT uuid,
  count(DISTINCT CASE WHEN section = 'used' THEN stat_key END) AS items_used,
  count(DISTINCT CASE WHEN section = 'mined' THEN stat_key END) AS blocks_mined,
  count(DISTINCT CASE WHEN section = 'broken' THEN stat_key END) AS items_broken,
  count(DISTINCT CASE WHEN section = 'killed' THEN stat_key END) AS mobs_killed,
  count(DISTINCT CASE WHEN section = 'crafted' THEN stat_key END) AS items_crafted,
  count(DISTINCT CASE WHEN section = 'dropped' THEN stat_key END) AS items_dropped,
  count(DISTINCT CASE WHEN section = 'killed_by' THEN stat_key END) AS killed_by_count,
  count(DISTINCT CASE WHEN section = 'picked_up' THEN stat_key END) AS items_picked_up
  FROM stored_counters GROUP BY uuid)
SELECT p.uuid, p.name,
  CAST(coalesce(items_used, 0) AS BIGINT) AS items_used, CAST(coalesce(blocks_mined, 0) AS BIGINT) AS blocks_mined,
  CAST(coalesce(items_broken, 0) AS BIGINT) AS items_broken, CAST(coalesce(mobs_killed, 0) AS BIGINT) AS mobs_killed,
  CAST(coalesce(items_crafted, 0) AS BIGINT) AS items_crafted, CAST(coalesce(items_dropped, 0) AS BIGINT) AS items_dropped,
  CAST(coalesce(killed_by_count, 0) AS BIGINT) AS killed_by_count,
  CAST(coalesce(items_picked_up, 0) AS BIGINT) AS items_picked_up
FROM player_registry p LEFT JOIN k ON k.uuid = p.uuid
