SELECT count(*) AS live_lines,
       (SELECT count(*) FROM latest_fact_versions WHERE is_deleted = 1) AS deleted_lines,
       (SELECT count(*) FROM baseline_lines) + (SELECT count(*) FROM cdc_apply_fact_sales) AS stored_versions,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       coalesce(sum(COLUMNS(['gross_sales', 'discount_amount', 'net_sales', 'allocated_freight'])), 0)::DECIMAL(24, 2),
       count(*) FILTER (l.net_sales <> l.gross_sales - l.discount_amount) AS calculation_errors
FROM fact_current_lines l
