SELECT stage, source_table, last_processed_lsn AS checkpoint_lsn, last_processed_seq_val AS checkpoint_seq_val,
       coalesce(checkpoint_lsn || checkpoint_seq_val, '') AS reached
FROM (VALUES ('clean', 'Orders'), ('clean', 'Order Details'), ('clean', 'Customers'),
             ('apply', 'Orders'), ('apply', 'Order Details')) AS queues(stage, source_table)
LEFT JOIN cdc_checkpoints USING (stage, source_table)
QUALIFY row_number() OVER (PARTITION BY stage, source_table ORDER BY last_processed_at DESC, reached DESC) = 1
