SELECT * EXCLUDE (is_deleted, source_table) FROM (FROM baseline_lines UNION ALL FROM cdc_apply_fact_sales)
WHERE start_lsn IS NULL OR start_lsn || seq_val <= (
    SELECT reached FROM standing_checkpoints c WHERE stage = 'clean' AND c.source_table = 'Order Details')
QUALIFY cdc_version = max(cdc_version) OVER (PARTITION BY order_id, product_id) AND is_deleted = 0
