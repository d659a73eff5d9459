SELECT 'Orders' AS source_table, start_lsn, seq_val, operation, processed_at FROM cdc_orders
UNION ALL SELECT 'Order Details', start_lsn, seq_val, operation, processed_at FROM cdc_order_details
UNION ALL SELECT 'Customers', start_lsn, seq_val, operation, processed_at FROM cdc_customers
