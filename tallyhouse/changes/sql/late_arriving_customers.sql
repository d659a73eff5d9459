WITH named AS (
    SELECT trim(customer_id, characters) AS customer_id, count(DISTINCT order_id) AS order_count,
           min(start_lsn) AS first_order_lsn
    FROM header_changes JOIN white_space ON true WHERE operation IN (2, 4) GROUP BY 1
), entered AS (
    SELECT trim(customer_id, characters) AS customer_id, min(start_lsn) AS entered_lsn
    FROM customer_changes JOIN white_space ON true WHERE operation = 2 GROUP BY 1
)
SELECT *, CASE WHEN entered_lsn IS NULL THEN 'missing' WHEN entered_lsn > first_order_lsn THEN 'late'
               ELSE 'in_time' END AS status
FROM named LEFT JOIN entered USING (customer_id)
WHERE customer_id <> '' AND customer_id NOT IN (SELECT trim(customer_id, (FROM white_space)) FROM customer_extracts)
