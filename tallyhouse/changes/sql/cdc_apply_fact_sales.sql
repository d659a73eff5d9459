-- Replays each order one change at a time. Every level of the recursion holds all lines of the order after
-- one more step, and `fresh` marks those that the step gave a new version.
WITH RECURSIVE headers AS (
    SELECT start_lsn AS header_lsn, seq_val AS header_seq_val, operation AS header_operation,
           (round(coalesce(freight, 0), 2) * 100)::BIGINT AS freight_cents,
           {customer_id: customer_id, employee_id: employee_id,
            date_keys: [if(year(moment) BETWEEN 1990 AND 2030, strftime(moment, '%Y%m%d'), NULL)::INT
                        FOR moment IN [order_date, required_date, shipped_date]]} AS header
    FROM header_changes
), priced AS (
    SELECT start_lsn, seq_val, operation, quantity, discount, round(unit_price, 2)::DECIMAL(12, 2) AS price,
           (price * quantity)::DECIMAL(14, 2) AS gross,
           round(gross::DECIMAL(24, 2) * discount, 2)::DECIMAL(14, 2) AS rebate
    FROM line_changes
), steps AS MATERIALIZED (
    SELECT p.*, header, freight_cents, struct_pack(price, quantity, discount, gross, rebate) AS line
    FROM cdc_pending_changes p JOIN priced USING (start_lsn, seq_val, operation)
    LEFT JOIN cdc_header_as_of USING (start_lsn, seq_val, operation)
    LEFT JOIN headers USING (header_lsn, header_seq_val, header_operation)
    WHERE source_table = 'Order Details'
    UNION ALL
    SELECT p.*, header, freight_cents, NULL
    FROM cdc_pending_changes p
    JOIN headers ON header_lsn = start_lsn AND header_seq_val = seq_val AND header_operation = operation
    WHERE source_table = 'Orders'
), replay AS (
    -- Each order also has a row without a product, which keeps it in the recursion and stands for a new line.
    SELECT 0::BIGINT AS step, order_id, product_id,
           {customer_id: customer_id, employee_id: employee_id,
            date_keys: [order_date_key, required_date_key, shipped_date_key]} AS header,
           {price: unit_price, quantity: quantity, discount: discount,
            gross: gross_sales, rebate: discount_amount} AS line,
           (allocated_freight * 100)::BIGINT AS share_cents, coalesce(cdc_operation, 'D') AS letter,
           coalesce(cdc_version, 0) AS version, ['', '', ''] AS made_by, false AS fresh
    FROM (FROM baseline_lines UNION ALL BY NAME SELECT DISTINCT order_id FROM steps)
    UNION ALL
    SELECT r.step + 1, r.order_id, if(fresh, coalesce(r.product_id, s.product_id), r.product_id),
           if(fresh AND takes_header, s.header, r.header),
           if(fresh AND NOT on_order AND s.operation <> 1, s.line, r.line),
           if(fresh AND takes_header,
              sign(s.freight_cents) * ((2 * abs(s.freight_cents) + sharers) // (2 * sharers)), r.share_cents),
           CASE WHEN NOT fresh THEN r.letter WHEN s.operation = 1 THEN 'D'
                WHEN s.operation = 2 AND NOT on_order THEN 'I' ELSE 'U' END,
           r.version + fresh::INT, if(fresh, change, r.made_by), fresh
    FROM (
        SELECT *, unnest(CASE
                   WHEN r.product_id IS NULL
                       THEN if(on_order OR s.operation = 1 OR line_exists OR s.header IS NULL, [false], [false, true])
                   WHEN r.made_by = change THEN [false]
                   WHEN on_order THEN [r.letter <> 'D']
                   ELSE [r.product_id = s.product_id AND (s.operation <> 1 OR r.letter <> 'D')] END) AS fresh
        FROM (
            SELECT r, s, s.source_table = 'Orders' AS on_order, [s.source_table, s.start_lsn, s.seq_val] AS change,
                   r.product_id IS NULL OR (on_order AND s.operation <> 1) AS takes_header,
                   count(*) FILTER (r.product_id = s.product_id) OVER (PARTITION BY r.order_id) > 0 AS line_exists,
                   count(*) FILTER (r.letter <> 'D') OVER (PARTITION BY r.order_id) + (NOT on_order)::INT AS sharers
            FROM replay r JOIN steps s ON s.order_id = r.order_id AND s.order_step = r.step + 1
        )
    )
)
SELECT order_id, product_id, header.customer_id, header.employee_id, header.date_keys[1] AS order_date_key,
       header.date_keys[2] AS required_date_key, header.date_keys[3] AS shipped_date_key,
       line.price AS unit_price, line.quantity, line.discount,
       line.gross AS gross_sales, line.rebate AS discount_amount,
       (line.gross - line.rebate)::DECIMAL(14, 2) AS net_sales,
       (share_cents * 0.01)::DECIMAL(14, 2) AS allocated_freight,
       letter AS cdc_operation, version AS cdc_version, (letter = 'D')::TINYINT AS is_deleted,
       made_by[2] AS start_lsn, made_by[3] AS seq_val, made_by[1] AS source_table
FROM replay WHERE fresh
