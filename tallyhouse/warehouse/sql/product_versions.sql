WITH opening AS (
    SELECT *, (trim(product_name, ' '), supplier_id, category_id, trim(quantity_per_unit, ' '), unit_price,
               units_in_stock, units_on_order, reorder_level, coalesce(discontinued, false)) AS tracked
    FROM product_extracts
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at, tracked) REPLACE (discontinued::TINYINT AS discontinued),
       extracted_at AS start_date, lead(extracted_at) OVER member AS end_date,
       (end_date IS NULL)::TINYINT AS is_current, row_number() OVER member AS version
FROM opening WINDOW member AS (PARTITION BY product_id ORDER BY extracted_at)
