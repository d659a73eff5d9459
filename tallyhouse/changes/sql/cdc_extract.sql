SELECT c.* FROM all_changes c JOIN cdc_state s ON s.source_table = c.source_table
WHERE start_lsn >= coalesce(lower(hex(last_processed_lsn)), '')
