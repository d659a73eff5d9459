-- How many geography rows match each logged customer; the key itself is arbitrary.
WITH logged AS (
    SELECT start_lsn, seq_val, operation,
           nullif(trim(nfc_normalize(COLUMNS('^(customer_id|country|region|city|postal_code|address)$')),
                       characters), '')
    FROM customer_changes JOIN white_space ON true WHERE operation IN (2, 4)
)
SELECT start_lsn, seq_val, operation, customer_id, count(spelling) AS matching_rows
FROM logged l LEFT JOIN normalized_addresses a
  ON [l.country, l.region, l.city, l.postal_code, l.address] IS NOT DISTINCT FROM
     [a.country, a.region, a.city, a.postal_code, a.address]
GROUP BY ALL
