SELECT stage, s.source_table, checkpoint_lsn, checkpoint_seq_val,
       count(start_lsn) AS pending_changes, count(DISTINCT start_lsn) AS pending_transactions,
       coalesce(max(start_lsn), checkpoint_lsn) AS next_lsn,
       coalesce(arg_max(seq_val, start_lsn || seq_val), checkpoint_seq_val) AS next_seq_val
FROM standing_checkpoints s
LEFT JOIN all_changes c ON c.source_table = s.source_table AND operation <> 3 AND start_lsn || seq_val > reached
GROUP BY stage, s.source_table, checkpoint_lsn, checkpoint_seq_val
