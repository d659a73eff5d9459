WITH deciding AS (
    FROM customer_changes WHERE operation <> 3
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_lsn DESC, seq_val DESC, operation DESC) = 1
)
SELECT *, NULL::VARCHAR AS last_lsn FROM newest_customers ANTI JOIN deciding USING (customer_id)
UNION ALL
SELECT * EXCLUDE (start_lsn, seq_val, operation, processed_at), start_lsn FROM deciding WHERE operation <> 1
