-- Per (section, key): players having it, exact total, mean rounded half up to 4 decimals, record.
WITH a AS (SELECT section, stat_key, count(DISTINCT uuid) AS players, sum(stat_value) AS total,
                  count(stat_value) AS n, max(stat_value) AS highest
           FROM stored_counters GROUP BY section, stat_key)
SELECT section, stat_key, CAST(players AS BIGINT) AS players, CAST(total AS DECIMAL(30,0)) AS total,
       CAST(CAST((2 * 10000 * CAST(total AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(24,4))
         AS avg_per_player,
       highest
FROM a
