SELECT 'Orders' AS source_table, start_lsn, seq_val, operation, order_id,
       NULL::BIGINT AS product_id, NULL::VARCHAR AS customer_id
FROM header_changes
UNION ALL SELECT 'Order Details', start_lsn, seq_val, operation, order_id, product_id, NULL FROM line_changes
UNION ALL SELECT 'Customers', start_lsn, seq_val, operation, NULL, NULL, customer_id FROM customer_changes
