SELECT source_table, time_bucket(INTERVAL 30 MINUTE, processed_at) AS window_start, operation,
       count(*) AS landed_rows, min(start_lsn) AS min_lsn, max(start_lsn) AS max_lsn
FROM landed_rows GROUP BY ALL
