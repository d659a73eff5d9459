SELECT l.*, p.category_id AS category_then, p.unit_price AS list_price
FROM sold_lines l LEFT JOIN product_extracts p ON p.product_id = l.product_id AND extracted_at <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id, l.product_id ORDER BY extracted_at DESC) = 1
