WITH periods AS (
    SELECT order_id, category_id, country, net,
           unnest(['all', strftime(full_date, '%Y'), year(full_date) || '-Q' || quarter(full_date),
                   strftime(full_date, '%Y-%m')]) AS period
    FROM sold_lines LEFT JOIN last_known_products USING (product_id) WHERE full_date IS NOT NULL
)
SELECT period, grouping(category_id) = 0 AS by_category, category_id, grouping(country) = 0 AS by_country, country,
       sum(net)::DECIMAL(24, 2) AS net_sales, count(DISTINCT order_id) AS order_count
FROM periods GROUP BY period, CUBE (category_id, country)
