SELECT order_id, product_id, 'header' AS reason, order_id::VARCHAR AS failed_value
FROM order_details ANTI JOIN order_headers USING (order_id)
UNION ALL
SELECT order_id, product_id, 'product', product_id::VARCHAR
FROM order_details ANTI JOIN newest_products USING (product_id)
UNION ALL
SELECT order_id, product_id, 'customer', customer_id
FROM sold_lines ANTI JOIN newest_customers USING (customer_id)
UNION ALL
SELECT order_id, product_id, 'employee', employee_id::VARCHAR
FROM sold_lines ANTI JOIN newest_employees USING (employee_id)
UNION ALL
SELECT order_id, product_id, 'order_date', strftime(order_date, '%Y-%m-%d')
FROM sold_lines WHERE full_date IS NULL
