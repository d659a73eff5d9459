WITH bounds AS (
    SELECT source_table, lower(hex(last_processed_lsn)) AS stored_lsn, min(start_lsn) AS oldest
    FROM cdc_state LEFT JOIN all_changes USING (source_table)
    WHERE source_table IN ('Orders', 'Order Details', 'Customers') GROUP BY ALL
), windows AS (
    SELECT source_table,
           CASE WHEN stored_lsn IS NULL THEN 'first_run' WHEN stored_lsn < oldest THEN 'recovery'
                ELSE 'incremental' END AS run_mode,
           stored_lsn, if(run_mode = 'incremental', stored_lsn, oldest) AS from_lsn,
           (SELECT max(start_lsn) FROM all_changes) AS to_lsn
    FROM bounds
)
SELECT *, (SELECT count(*) FROM all_changes c
           WHERE c.source_table = w.source_table AND start_lsn BETWEEN from_lsn AND to_lsn) AS change_count
FROM windows w
