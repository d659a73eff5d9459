WITH signed AS (
    SELECT *, if(operation IN (2, 4), 1, -1) AS direction, round(unit_price, 2)::DECIMAL(24, 2) * quantity AS gross
    FROM line_changes
)
SELECT product_id, sum(direction)::BIGINT AS line_delta, sum(direction * quantity::BIGINT)::BIGINT AS quantity_delta,
       sum(direction * (gross - round(gross * discount, 2)))::DECIMAL(24, 2) AS net_delta
FROM signed GROUP BY product_id
