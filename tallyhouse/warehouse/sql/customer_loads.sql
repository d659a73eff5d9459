-- Normalized customers per night, with their previous row as `old`.
WITH normal AS (
    SELECT nullif(trim(nfc_normalize(COLUMNS(* EXCLUDE (extracted_at, characters))), characters), ''),
           extracted_at, c.customer_id AS raw_id
    FROM customer_extracts c JOIN white_space ON true
), kept AS (
    SELECT * EXCLUDE (raw_id), struct_pack(*COLUMNS(* EXCLUDE (raw_id, extracted_at))) AS new
    FROM normal WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY raw_id) = 1
)
SELECT *, lag(new) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS old FROM kept
