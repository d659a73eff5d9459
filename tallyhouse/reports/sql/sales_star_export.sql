SELECT order_id, product_id, order_date::DATE AS order_day, trim(product_name, ' ') AS product_name,
       trim(category_name, ' ') AS category_name, trim(s.company_name, ' ') AS supplier_name,
       trim(c.company_name, ' ') AS customer_name, trim(last_name, ' ') AS employee_last_name, l.country,
       net::DECIMAL(14, 2) AS net_sales
FROM sold_lines l
LEFT JOIN last_known_products USING (product_id)
LEFT JOIN last_known_categories USING (category_id)
LEFT JOIN last_known_suppliers s USING (supplier_id)
LEFT JOIN last_known_customers c USING (customer_id)
LEFT JOIN last_known_employees USING (employee_id)
