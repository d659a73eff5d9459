WITH headers AS (
    SELECT *, [order_date, required_date, shipped_date] AS moments,
           [if(year(moment) BETWEEN 1990 AND 2030, strftime(moment, '%Y%m%d'), NULL)::INT FOR moment IN moments] AS keys
    FROM header_changes WHERE operation IN (2, 4)
)
SELECT start_lsn, seq_val, operation, order_id, c.version AS customer_version, e.version AS employee_version,
       keys[1] AS order_date_key, keys[2] AS required_date_key, keys[3] AS shipped_date_key,
       EXISTS (FROM distinct_addresses a
               WHERE a.country = ship_country AND a.city = ship_city AND a.region IS NOT DISTINCT FROM ship_region
                 AND a.postal_code IS NOT DISTINCT FROM ship_postal_code
                 AND a.address IS NOT DISTINCT FROM ship_address) AS has_geography,
       CASE WHEN h.customer_id IS NOT NULL AND c.version IS NULL THEN 'unknown_customer'
            WHEN h.employee_id IS NOT NULL AND e.version IS NULL THEN 'unknown_employee'
            WHEN list_count(keys) < list_count(moments) THEN 'unknown_date' ELSE 'ok' END AS status
FROM headers h
LEFT JOIN customer_versions c ON c.customer_id = h.customer_id AND c.is_current = 1
LEFT JOIN employee_versions e ON e.employee_id = h.employee_id AND e.is_current = 1
