SELECT c.* FROM line_changes c JOIN standing_checkpoints ON stage = 'clean' AND source_table = 'Order Details'
WHERE operation <> 3 AND start_lsn || seq_val > reached
