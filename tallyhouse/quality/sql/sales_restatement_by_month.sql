WITH lines AS (
    SELECT order_date_key, net_sales AS was FROM baseline_lines
    UNION ALL BY NAME
    SELECT order_date_key, net_sales AS became FROM fact_current_lines
)
SELECT order_date_key // 100 AS month_key, count(was) AS baseline_lines, count(became) AS current_lines,
       coalesce(sum(was), 0)::DECIMAL(24, 2) AS baseline_net, coalesce(sum(became), 0)::DECIMAL(24, 2) AS current_net,
       (current_net - baseline_net)::DECIMAL(24, 2) AS net_change
FROM lines GROUP BY month_key
