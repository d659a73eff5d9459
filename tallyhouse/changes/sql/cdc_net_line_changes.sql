WITH lines AS (
    SELECT order_id, product_id, first(operation ORDER BY start_lsn, seq_val, operation) <> 2 AS existed,
           last(c ORDER BY start_lsn, seq_val, operation) FILTER (operation <> 3) AS final,
           count(*) FILTER (operation <> 3) AS change_count
    FROM line_changes c GROUP BY order_id, product_id
)
SELECT order_id, product_id, final.unit_price, final.quantity, final.discount,
       CASE WHEN NOT existed THEN 'I' WHEN final.operation = 1 THEN 'D' ELSE 'U' END AS net_operation,
       final.start_lsn, final.seq_val, change_count
FROM lines WHERE change_count > 0 AND (existed OR final.operation <> 1)
