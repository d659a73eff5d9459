WITH changes AS (
    SELECT source_table, start_lsn, seq_val, operation, min(processed_at) AS first_landed_at
    FROM landed_rows WHERE operation <> 3 GROUP BY ALL
), checked AS (
    SELECT *, max(start_lsn || seq_val) OVER (
               PARTITION BY source_table ORDER BY time_bucket(INTERVAL 30 MINUTE, first_landed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS reached
    FROM changes
)
SELECT * EXCLUDE (reached), reached[:20] AS checkpoint_lsn, reached[21:] AS checkpoint_seq_val
FROM checked WHERE start_lsn || seq_val <= reached
