SELECT product_id, count(*) AS line_count, count(*) FILTER (unit_price < list_price) AS below_list_lines,
       sum(list_price::DECIMAL(24, 2) * quantity)::DECIMAL(24, 2) AS list_value, sum(net)::DECIMAL(24, 2) AS net_sales,
       net_sales::DOUBLE / nullif(list_value, 0)::DOUBLE AS realization
FROM lines_with_product_then WHERE list_price IS NOT NULL GROUP BY product_id
