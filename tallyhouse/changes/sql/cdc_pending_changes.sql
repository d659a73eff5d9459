SELECT source_table, start_lsn, seq_val, operation, order_id, product_id,
       row_number() OVER (ORDER BY start_lsn, seq_val, source_table, operation) AS sequence_number,
       row_number() OVER (PARTITION BY order_id ORDER BY start_lsn, seq_val, source_table, operation) AS order_step
FROM all_changes JOIN standing_checkpoints USING (source_table)
WHERE stage = 'apply' AND operation <> 3 AND start_lsn || seq_val > reached
