SELECT full_date, sum(gross)::DECIMAL(24, 2) AS gross_sales, sum(rebate)::DECIMAL(24, 2) AS discount_amount,
       sum(net)::DECIMAL(24, 2) AS net_sales
FROM sold_lines WHERE full_date IS NOT NULL GROUP BY full_date
