-- The placeholders without their surrogate keys.
WITH fact AS (
    SELECT *, is_deleted = 0 AND cdc_version = max(cdc_version) OVER (PARTITION BY order_id, product_id) AS is_live
    FROM (FROM baseline_lines UNION ALL FROM cdc_apply_fact_sales)
), mentions AS (
    SELECT unnest(['product', 'customer', 'employee']) AS dimension,
           unnest([product_id::VARCHAR, nullif(trim(nfc_normalize(customer_id), characters), ''),
                   employee_id::VARCHAR]) AS member_id,
           if(is_live, net_sales, NULL) AS net
    FROM fact JOIN white_space ON true
), members(dimension, member_id) AS (
    SELECT 'product', product_id::VARCHAR FROM product_extracts
    UNION SELECT 'customer', customer_id FROM customer_loads
    UNION SELECT 'employee', employee_id::VARCHAR FROM employee_extracts
)
SELECT dimension, member_id, member_name, count(net) AS live_lines, coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_sales
FROM mentions ANTI JOIN members USING (dimension, member_id)
LEFT JOIN (SELECT 'customer' AS dimension, * FROM logged_customer_names) USING (dimension, member_id)
WHERE member_id IS NOT NULL GROUP BY ALL
