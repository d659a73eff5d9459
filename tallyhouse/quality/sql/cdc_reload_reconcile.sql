WITH fresh AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY order_id) AS line_count,
           round(unit_price::DECIMAL(24, 4) * quantity, 2)::DECIMAL(24, 2) AS gross,
           (gross - round(gross * discount, 2))::DECIMAL(14, 2) AS fresh_net,
           (coalesce(sign(freight) * ((abs(freight * 10000)::HUGEINT + 50 * line_count) // (100 * line_count)), 0)
               ::DECIMAL(20, 0) * 0.01)::DECIMAL(14, 2) AS fresh_freight
    FROM merge_order_details JOIN merge_order_headers USING (order_id)
)
SELECT order_id, product_id,
       CASE WHEN net_sales IS NULL THEN 'missing' WHEN fresh_net IS NULL THEN 'extra'
            WHEN net_sales <> fresh_net THEN 'amount' WHEN allocated_freight <> fresh_freight THEN 'freight'
       END AS difference,
       net_sales AS fact_net, fresh_net, allocated_freight AS fact_freight, fresh_freight
FROM fact_current_lines FULL JOIN fresh USING (order_id, product_id) WHERE difference IS NOT NULL
