SELECT category_then, category_id AS category_now, count(*) AS line_count, sum(net)::DECIMAL(24, 2) AS net_sales
FROM lines_with_product_then LEFT JOIN last_known_products USING (product_id) GROUP BY ALL
