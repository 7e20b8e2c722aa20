-- Per player: kills, deaths and kills/deaths rounded half up to 4 decimals (NULL without deaths).
WITH a AS (SELECT uuid, sum(CASE WHEN section = 'killed' THEN stat_value END) AS k,
                  sum(CASE WHEN section = 'killed_by' THEN stat_value END) AS d
           FROM stored_counters GROUP BY uuid),
b AS (SELECT p.uuid, p.name, CAST(coalesce(a.k, 0) AS HUGEINT) AS k, CAST(coalesce(a.d, 0) AS HUGEINT) AS d
      FROM player_registry p LEFT JOIN a ON a.uuid = p.uuid)
SELECT uuid, name, CAST(k AS DECIMAL(30,0)) AS kills, CAST(d AS DECIMAL(30,0)) AS deaths,
       CASE WHEN d > 0 THEN CAST(CAST((2 * 10000 * k + d) // (2 * d) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) END
         AS ratio
FROM b
