-- Causes of death ranked by exact total deaths.
WITH a AS (SELECT stat_key, CAST(count(DISTINCT uuid) AS BIGINT) AS victims,
                  CAST(sum(stat_value) AS DECIMAL(30,0)) AS total_deaths
           FROM stored_counters WHERE section = 'killed_by' GROUP BY stat_key)
SELECT stat_key, victims, total_deaths,
       CAST(row_number() OVER (ORDER BY total_deaths DESC NULLS LAST, stat_key) AS BIGINT) AS board_rank
FROM a
