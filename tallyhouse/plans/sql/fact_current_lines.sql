SELECT * EXCLUDE (is_deleted, start_lsn, seq_val, source_table) FROM latest_fact_versions WHERE is_deleted = 0
