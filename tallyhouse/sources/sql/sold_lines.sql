-- Every line with a header. DuckDB divides decimals as doubles, so freight is shared out in whole numbers.
SELECT order_id, product_id, unit_price, quantity, discount,
       h.* EXCLUDE (order_id, customer_id),
       trim(h.customer_id, (FROM white_space)) AS customer_id,
       nullif(trim(ship_country, (FROM white_space)), '') AS country,
       CASE WHEN year(order_date) BETWEEN 1990 AND 2030 THEN order_date::DATE END AS full_date,
       count(*) OVER (PARTITION BY order_id) AS line_count,
       round(unit_price::DECIMAL(24, 4) * quantity, 2)::DECIMAL(24, 2) AS gross,
       round(gross * discount, 2)::DECIMAL(24, 2) AS rebate,
       gross - rebate AS net,
       coalesce(sign(freight) * ((abs(freight * 10000)::HUGEINT + 50 * line_count) // (100 * line_count)), 0)
           ::DECIMAL(20, 0) * 0.01 AS freight_share
FROM order_details JOIN order_headers h USING (order_id)
