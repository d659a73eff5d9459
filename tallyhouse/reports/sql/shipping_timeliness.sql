WITH days AS (
    SELECT ship_via, if(year(COLUMNS('_date$')) BETWEEN 1990 AND 2030, COLUMNS('_date$')::DATE, NULL) FROM order_headers
)
SELECT strftime(order_date, '%Y%m')::INT AS month_key, ship_via, count(*) AS order_count,
       count(shipped_date) AS shipped_orders, count(*) FILTER (shipped_date > required_date) AS late_orders,
       count(*) FILTER (shipped_date < order_date) AS shipped_before_order,
       avg(shipped_date - order_date) FILTER (shipped_date >= order_date) AS average_days_to_ship
FROM days WHERE order_date IS NOT NULL GROUP BY ALL
