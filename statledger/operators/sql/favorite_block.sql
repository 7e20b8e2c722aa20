-- Each miner's largest mined counter (ties to the smallest key) and its share of the player's total.
WITH m AS (SELECT uuid, stat_key, stat_value FROM stored_counters WHERE section = 'mined' AND stat_value IS NOT NULL),
r AS (SELECT uuid, stat_key, stat_value,
             row_number() OVER (PARTITION BY uuid ORDER BY stat_value DESC, stat_key) AS rn,
             sum(stat_value) OVER (PARTITION BY uuid) AS total
      FROM m)
SELECT r.uuid, p.name, r.stat_key, r.stat_value,
       CASE WHEN total > 0 THEN CAST(CAST((2 * 10000 * CAST(r.stat_value AS HUGEINT) + CAST(total AS HUGEINT))
                                          // (2 * CAST(total AS HUGEINT)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(5,4))
       END AS share
FROM r LEFT JOIN player_registry p ON p.uuid = r.uuid
WHERE rn = 1
