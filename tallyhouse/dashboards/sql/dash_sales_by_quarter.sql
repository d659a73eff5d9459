SELECT year(full_date) || '-Q' || quarter(full_date) AS quarter_label, year(full_date)::INT AS year_number,
       quarter(full_date)::INT AS quarter_number, sum(net)::DECIMAL(24, 2) AS net_sales
FROM sold_lines WHERE full_date IS NOT NULL GROUP BY ALL
