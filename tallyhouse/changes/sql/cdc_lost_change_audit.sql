WITH images AS (
    SELECT 'Orders' AS source_table, start_lsn, seq_val, operation, order_id, NULL::BIGINT AS product_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (start_lsn, seq_val, operation, processed_at)))) AS image
    FROM header_changes
    UNION ALL
    SELECT 'Order Details', start_lsn, seq_val, operation, order_id, product_id,
           to_json([unit_price, quantity, discount])
    FROM line_changes
)
SELECT * EXCLUDE (image),
       CASE WHEN operation = 2 AND lag(operation) OVER chain IN (2, 4) THEN 'insert_of_existing'
            WHEN operation IN (1, 3, 4) AND lag(operation) OVER chain = 1 THEN 'change_of_deleted'
            WHEN operation IN (1, 3) AND lag(operation) OVER chain IN (2, 4) AND image <> lag(image) OVER chain
                THEN 'stale_image' END AS problem,
       lag(start_lsn) OVER chain AS previous_lsn
FROM images WINDOW chain AS (PARTITION BY source_table, order_id, product_id ORDER BY start_lsn, seq_val, operation)
QUALIFY problem IS NOT NULL
