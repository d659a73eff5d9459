SELECT employee_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       sum(net)::DECIMAL(24, 2) AS net_sales, count(DISTINCT order_id) AS order_count,
       sum(freight_share)::DECIMAL(24, 2) AS allocated_freight
FROM sold_lines LEFT JOIN last_known_employees USING (employee_id) GROUP BY ALL
