WITH headers AS (
    FROM cdc_orders WHERE operation = 2
    QUALIFY row_number() OVER (PARTITION BY start_lsn, seq_val ORDER BY processed_at) = 1
), lines AS (
    SELECT *, round(unit_price, 2)::DECIMAL(24, 2) * quantity AS gross FROM cdc_order_details WHERE operation = 2
    QUALIFY row_number() OVER (PARTITION BY start_lsn, seq_val ORDER BY processed_at) = 1
)
SELECT h.start_lsn, h.seq_val, order_id, customer_id, count(*) AS line_count,
       sum(gross - round(gross * discount, 2))::DECIMAL(24, 2) AS net_sales
FROM headers h JOIN lines l USING (order_id)
WHERE l.processed_at BETWEEN h.processed_at - INTERVAL 1 HOUR AND h.processed_at + INTERVAL 1 HOUR
GROUP BY ALL
