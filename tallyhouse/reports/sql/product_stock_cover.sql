WITH sold AS (
    SELECT product_id, sum(quantity) AS units FROM sold_lines
    WHERE (SELECT max(extracted_at)::DATE FROM product_extracts) - order_date::DATE BETWEEN 0 AND 89
    GROUP BY product_id
)
SELECT product_id, supplier_id, coalesce(units_in_stock, 0)::BIGINT + coalesce(units_on_order, 0) AS available_units,
       coalesce(units, 0)::BIGINT AS units_sold, if(units > 0, available_units * 90 / units, NULL) AS days_of_cover,
       NOT coalesce(discontinued, false) AND available_units <= coalesce(reorder_level, 0) AS needs_reorder
FROM newest_products LEFT JOIN sold USING (product_id)
