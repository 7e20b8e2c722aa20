-- One row per section: players, keys, rows, exact total, NULL values, last update.
SELECT section, CAST(count(DISTINCT uuid) AS BIGINT) AS players, CAST(count(DISTINCT stat_key) AS BIGINT) AS key_count,
       CAST(count(*) AS BIGINT) AS row_count, CAST(sum(stat_value) AS DECIMAL(30,0)) AS total,
       CAST(count(*) - count(stat_value) AS BIGINT) AS null_values, max(updated_at) AS last_updated
FROM stored_counters GROUP BY section
