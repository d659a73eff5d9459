SELECT coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_sales, coalesce(sum(gross), 0)::DECIMAL(24, 2) AS gross_sales,
       coalesce(sum(rebate), 0)::DECIMAL(24, 2) AS discount_amount, count(DISTINCT order_id) AS order_count
FROM sold_lines
