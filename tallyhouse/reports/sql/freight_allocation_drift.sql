SELECT order_id, line_count, round(coalesce(freight, 0), 2)::DECIMAL(14, 2) AS order_freight,
       freight_share::DECIMAL(14, 2) AS line_share, sum(freight_share)::DECIMAL(14, 2) AS allocated_freight,
       (allocated_freight - order_freight)::DECIMAL(14, 2) AS drift
FROM sold_lines GROUP BY order_id, line_count, freight, freight_share HAVING drift <> 0
