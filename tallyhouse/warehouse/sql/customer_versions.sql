SELECT * EXCLUDE (extracted_at, new, old), extracted_at AS start_date, lead(extracted_at) OVER member AS end_date,
       (end_date IS NULL)::TINYINT AS is_current, row_number() OVER member AS version
FROM customer_loads WHERE new IS DISTINCT FROM old
WINDOW member AS (PARTITION BY customer_id ORDER BY extracted_at)
