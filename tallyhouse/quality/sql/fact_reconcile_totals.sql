WITH lines AS (
    SELECT 'source' AS layer, order_id, product_id, gross, rebate, net, freight_share FROM sold_lines
    UNION ALL
    SELECT 'staging', order_id, product_id, gross_sales, discount_amount, net_sales, allocated_freight
    FROM staged_lines
    UNION ALL
    SELECT 'warehouse', order_id, product_id, gross_sales, discount_amount, net_sales, allocated_freight
    FROM baseline_lines
), metrics AS (
    SELECT layer,
           unnest(['row_count', 'order_count', 'product_count',
                   'gross_sales', 'discount_amount', 'net_sales', 'allocated_freight']) AS metric,
           unnest([count(order_id), count(DISTINCT order_id), count(DISTINCT product_id),
                   sum(gross), sum(rebate), sum(net), sum(freight_share)]) AS value
    FROM unnest(['source', 'staging', 'warehouse']) AS layers(layer) LEFT JOIN lines USING (layer) GROUP BY layer
)
SELECT metric, coalesce(max(value) FILTER (layer = 'source'), 0)::DECIMAL(24, 2) AS source_value,
       coalesce(max(value) FILTER (layer = 'staging'), 0)::DECIMAL(24, 2) AS staging_value,
       coalesce(max(value) FILTER (layer = 'warehouse'), 0)::DECIMAL(24, 2) AS warehouse_value,
       staging_value = source_value AS staging_matches, warehouse_value = staging_value AS warehouse_matches
FROM metrics GROUP BY metric
