-- The staging fact without its surrogate keys.
WITH places AS (
    SELECT [trim(country, ' '), trim(coalesce(region, ''), ' '), trim(city, ' '),
            trim(coalesce(postal_code, ''), ' '), trim(coalesce(address, ''), ' ')] AS place
    FROM distinct_addresses WHERE country IS NOT NULL AND city IS NOT NULL
), located AS (
    SELECT order_id FROM order_headers JOIN white_space ON true
    WHERE ship_country <> '' AND ship_city <> ''
      AND [trim(coalesce(field, ''), characters)
           FOR field IN [ship_country, ship_region, ship_city, ship_postal_code, ship_address]] IN (FROM places)
)
SELECT order_id, product_id, customer_id, employee_id,
       strftime(full_date, '%Y%m%d')::INT AS order_date_key,
       if(year(required_date) BETWEEN 1990 AND 2030, strftime(required_date, '%Y%m%d'), NULL)::INT AS required_date_key,
       if(year(shipped_date) BETWEEN 1990 AND 2030, strftime(shipped_date, '%Y%m%d'), NULL)::INT AS shipped_date_key,
       round(unit_price, 2)::DECIMAL(12, 2) AS unit_price, quantity, discount,
       gross::DECIMAL(14, 2) AS gross_sales, rebate::DECIMAL(14, 2) AS discount_amount,
       net::DECIMAL(14, 2) AS net_sales, freight_share::DECIMAL(14, 2) AS allocated_freight,
       order_id IN (FROM located) AS has_geography
FROM sold_lines
WHERE product_id IN (SELECT product_id FROM newest_products)
  AND customer_id IN (SELECT customer_id FROM newest_customers)
  AND employee_id IN (SELECT employee_id FROM newest_employees)
