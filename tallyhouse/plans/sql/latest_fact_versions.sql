SELECT * FROM (FROM baseline_lines UNION ALL FROM cdc_apply_fact_sales)
QUALIFY cdc_version = max(cdc_version) OVER (PARTITION BY order_id, product_id)
