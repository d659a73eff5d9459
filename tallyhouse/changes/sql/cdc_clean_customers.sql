SELECT c.* FROM customer_changes c JOIN standing_checkpoints ON stage = 'clean' AND source_table = 'Customers'
WHERE operation <> 3 AND start_lsn || seq_val > reached
