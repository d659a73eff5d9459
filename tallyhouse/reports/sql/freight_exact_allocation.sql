WITH charged AS (
    SELECT *, (round(coalesce(freight, 0), 2) * 100)::BIGINT AS cents,
           row_number() OVER (PARTITION BY order_id ORDER BY product_id) AS place
    FROM sold_lines
)
SELECT order_id, product_id, freight_share::DECIMAL(14, 2) AS equal_share,
       (sign(cents) * ((abs(cents) + line_count - place) // line_count) * 0.01)::DECIMAL(14, 2) AS exact_share
FROM charged
