SELECT customer_id, nullif(trim(nfc_normalize(company_name), characters), '') AS company_name,
       sum(net)::DECIMAL(24, 2) AS net_sales, row_number() OVER (ORDER BY sum(net) DESC, customer_id)::INT AS sales_rank
FROM sold_lines LEFT JOIN last_known_customers USING (customer_id) JOIN white_space ON true
WHERE customer_id <> '' GROUP BY 1, 2 QUALIFY sales_rank <= 10
