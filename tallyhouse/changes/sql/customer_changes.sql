SELECT * FROM cdc_customers
QUALIFY row_number() OVER (PARTITION BY start_lsn, seq_val, operation ORDER BY processed_at DESC) = 1
