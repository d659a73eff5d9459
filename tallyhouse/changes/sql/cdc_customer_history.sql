WITH normal AS (
    SELECT start_lsn, seq_val, operation,
           nullif(trim(nfc_normalize(COLUMNS(* EXCLUDE (start_lsn, seq_val, operation, processed_at, characters))),
                       characters), '')
    FROM customer_changes JOIN white_space ON true WHERE operation <> 3
), turns AS (
    SELECT *, if(operation = 1, NULL, [company_name, contact_name, contact_title, address, city, region, postal_code,
                                       country, phone, fax]) AS state
    FROM normal WHERE customer_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY start_lsn, seq_val, operation)
)
SELECT customer_id, count(state) OVER member AS version, * EXCLUDE (customer_id, start_lsn, seq_val, operation, state),
       start_lsn AS from_lsn, seq_val AS from_seq_val, lead(start_lsn) OVER member AS to_lsn,
       lead(seq_val) OVER member AS to_seq_val, (to_lsn IS NULL)::TINYINT AS is_current
FROM turns WINDOW member AS (PARTITION BY customer_id ORDER BY start_lsn, seq_val, operation)
QUALIFY state IS NOT NULL
