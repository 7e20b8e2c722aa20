-- The killed key with the largest exact total; ties to the smallest key, all-NULL keys last.
SELECT stat_key, CAST(sum(stat_value) AS DECIMAL(30,0)) AS total_kills
FROM stored_counters WHERE section = 'killed'
GROUP BY stat_key ORDER BY total_kills DESC NULLS LAST, stat_key LIMIT 1
