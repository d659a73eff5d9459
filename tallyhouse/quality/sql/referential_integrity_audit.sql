WITH checks(relation, value, known) AS (
    SELECT 'line_order', order_id::VARCHAR, order_id IN (SELECT order_id FROM order_headers) FROM order_details
    UNION ALL
    SELECT 'line_product', product_id::VARCHAR, product_id IN (SELECT product_id FROM newest_products)
    FROM order_details
    UNION ALL
    SELECT 'order_customer', id, id IN (SELECT customer_id FROM newest_customers)
    FROM (SELECT trim(customer_id, (FROM white_space)) AS id FROM order_headers)
    UNION ALL
    SELECT 'order_employee', employee_id::VARCHAR, employee_id IN (SELECT employee_id FROM newest_employees)
    FROM order_headers
    UNION ALL
    SELECT 'order_date', order_date::DATE::VARCHAR, year(order_date) BETWEEN 1990 AND 2030 FROM order_headers
    UNION ALL
    SELECT 'required_date', required_date::DATE::VARCHAR, year(required_date) BETWEEN 1990 AND 2030 FROM order_headers
    UNION ALL
    SELECT 'shipped_date', shipped_date::DATE::VARCHAR, year(shipped_date) BETWEEN 1990 AND 2030 FROM order_headers
    UNION ALL
    SELECT 'product_supplier', supplier_id::VARCHAR, supplier_id IN (SELECT supplier_id FROM newest_suppliers)
    FROM newest_products
    UNION ALL
    SELECT 'product_category', category_id::VARCHAR, category_id IN (SELECT category_id FROM newest_categories)
    FROM newest_products
    UNION ALL
    SELECT 'employee_manager', reports_to::VARCHAR, reports_to IN (SELECT employee_id FROM newest_employees)
    FROM newest_employees
)
SELECT r.relation, count(c.relation) AS checked_rows, count(c.relation) - count(value) AS null_rows,
       count(value) FILTER (NOT known) AS orphan_rows, count(DISTINCT value) FILTER (NOT known) AS orphan_values
FROM unnest(['line_order', 'line_product', 'order_customer', 'order_employee', 'order_date', 'required_date',
             'shipped_date', 'product_supplier', 'product_category', 'employee_manager']) AS r(relation)
LEFT JOIN checks c ON c.relation = r.relation GROUP BY r.relation
