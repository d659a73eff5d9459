SELECT c.category_id, trim(category_name, ' ') AS category_name, sum(net)::DECIMAL(24, 2) AS net_sales
FROM sold_lines LEFT JOIN last_known_products p USING (product_id)
LEFT JOIN last_known_categories c ON c.category_id = p.category_id
GROUP BY ALL
