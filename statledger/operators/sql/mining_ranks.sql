-- Every miner's rank by exact mined total: ties share a rank, NULL totals rank last.
WITH a AS (SELECT uuid, CAST(sum(stat_value) AS DECIMAL(30,0)) AS total FROM stored_counters
           WHERE section = 'mined' GROUP BY uuid)
SELECT a.uuid, p.name, a.total AS total_blocks_mined,
       CAST(rank() OVER (ORDER BY a.total DESC NULLS LAST) AS BIGINT) AS board_rank,
       CAST(count(*) OVER () AS BIGINT) AS miners
FROM a LEFT JOIN player_registry p ON p.uuid = a.uuid
