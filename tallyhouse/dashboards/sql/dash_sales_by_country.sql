SELECT country, sum(net)::DECIMAL(24, 2) AS net_sales FROM sold_lines GROUP BY country
