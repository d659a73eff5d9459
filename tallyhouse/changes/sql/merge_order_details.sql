WITH deciding AS (
    FROM line_changes WHERE operation <> 3
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY start_lsn DESC, seq_val DESC, operation DESC) = 1
)
SELECT * FROM order_details ANTI JOIN deciding USING (order_id, product_id)
UNION ALL
SELECT * EXCLUDE (start_lsn, seq_val, operation, processed_at) FROM deciding WHERE operation <> 1
