SELECT product_id, trim(product_name, ' ') AS product_name, sum(net)::DECIMAL(24, 2) AS net_sales,
       row_number() OVER (ORDER BY sum(net) DESC, product_id)::INT AS sales_rank
FROM sold_lines LEFT JOIN last_known_products USING (product_id)
GROUP BY 1, 2 QUALIFY sales_rank <= 10
