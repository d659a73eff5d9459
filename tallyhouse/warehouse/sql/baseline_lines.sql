-- The warehouse baseline without its surrogate keys and load time.
SELECT * EXCLUDE (has_geography), 'I' AS cdc_operation, 1::BIGINT AS cdc_version, 0::TINYINT AS is_deleted,
       NULL::VARCHAR AS start_lsn, NULL::VARCHAR AS seq_val, NULL::VARCHAR AS source_table
FROM staged_lines WHERE order_date_key IS NOT NULL
