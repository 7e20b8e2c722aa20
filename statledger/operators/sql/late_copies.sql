-- Copies that landed after the next run (six hours later) had started.
SELECT file_id, snapshot_ts, path, landed_at,
       date_sub('second', snapshot_ts, landed_at) AS delay_seconds,
       CAST(date_sub('microsecond', snapshot_ts, landed_at) // 21600000000 AS BIGINT) AS runs_missed
FROM stat_files WHERE landed_at > snapshot_ts + INTERVAL 6 HOUR
