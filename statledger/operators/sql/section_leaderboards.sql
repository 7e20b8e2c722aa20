-- Top 100 players of every section by exact total, with rank.
WITH a AS (SELECT section, uuid, CAST(sum(stat_value) AS DECIMAL(30,0)) AS total,
                  CAST(count(DISTINCT stat_key) AS BIGINT) AS unique_keys
           FROM stored_counters GROUP BY section, uuid),
r AS (SELECT a.section, a.uuid, p.name, a.total, a.unique_keys,
             row_number() OVER (PARTITION BY a.section ORDER BY a.total DESC NULLS LAST, a.uuid) AS board_rank
      FROM a JOIN player_registry p ON p.uuid = a.uuid)
SELECT section, CAST(board_rank AS INTEGER) AS board_rank, uuid, name, total, unique_keys
FROM r WHERE board_rank <= 100
