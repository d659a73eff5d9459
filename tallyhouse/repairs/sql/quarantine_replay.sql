WITH held AS (
    SELECT DISTINCT order_id, product_id FROM order_details ANTI JOIN baseline_lines USING (order_id, product_id)
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS line_count FROM merge_order_details
), checked AS (
    SELECT *, trim(h.customer_id, (FROM white_space)) AS stripped_id,
           CASE WHEN has_header IS NULL THEN 'header'
                WHEN product_id NOT IN (SELECT product_id FROM product_extracts) THEN 'product'
                WHEN (nfc_normalize(trim(h.customer_id, (FROM white_space))) IN (
                    SELECT customer_id FROM customer_loads UNION SELECT member_id FROM logged_customer_names
                )) IS NOT TRUE THEN 'customer'
                WHEN (employee_id IN (SELECT employee_id FROM employee_extracts)) IS NOT TRUE THEN 'employee'
                WHEN (year(order_date) BETWEEN 1990 AND 2030) IS NOT TRUE THEN 'order_date' END AS failure
    FROM held LEFT JOIN lines USING (order_id, product_id)
    LEFT JOIN (SELECT *, true AS has_header FROM merge_order_headers) h USING (order_id)
    LEFT JOIN (SELECT DISTINCT order_id, product_id, true AS versioned FROM cdc_apply_fact_sales)
        USING (order_id, product_id)
), judged AS (
    SELECT *, CASE WHEN versioned THEN 'superseded'
                   WHEN line_count IS NULL THEN 'deleted'
                   WHEN has_header IS NULL
                       AND order_id IN (SELECT order_id FROM header_changes WHERE operation = 1) THEN 'deleted'
                   WHEN failure IS NOT NULL THEN 'waiting' ELSE 'loaded' END AS status
    FROM checked
), loaded AS (
    SELECT order_id, product_id, stripped_id AS customer_id, employee_id,
           strftime(order_date, '%Y%m%d')::INT AS order_date_key,
           if(year(required_date) BETWEEN 1990 AND 2030, strftime(required_date, '%Y%m%d'), NULL)::INT
               AS required_date_key,
           if(year(shipped_date) BETWEEN 1990 AND 2030, strftime(shipped_date, '%Y%m%d'), NULL)::INT
               AS shipped_date_key,
           round(j.unit_price, 2)::DECIMAL(12, 2) AS unit_price, quantity, discount,
           round(j.unit_price::DECIMAL(24, 4) * quantity, 2)::DECIMAL(14, 2) AS gross_sales,
           round(gross_sales::DECIMAL(24, 2) * discount, 2)::DECIMAL(14, 2) AS discount_amount,
           (gross_sales - discount_amount)::DECIMAL(14, 2) AS net_sales,
           (coalesce(sign(freight) * ((abs(freight * 10000)::HUGEINT + 50 * line_count) // (100 * line_count)), 0)
               ::DECIMAL(20, 0) * 0.01)::DECIMAL(14, 2) AS allocated_freight
    FROM judged j WHERE status = 'loaded'
)
SELECT * FROM (SELECT order_id, product_id, status, if(status = 'waiting', failure, NULL) AS reason FROM judged)
LEFT JOIN loaded USING (order_id, product_id)
