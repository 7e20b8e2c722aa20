-- Paths copied more than once into one landing, and the copy that counts.
SELECT snapshot_ts, path, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT text) AS BIGINT) AS distinct_texts,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       arg_max(file_id, (landed_at, file_id)) AS kept_file_id
FROM stat_files GROUP BY snapshot_ts, path HAVING count(*) >= 2
