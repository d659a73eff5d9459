SELECT nullif(trim(nfc_normalize(customer_id), characters), '') AS member_id,
       nullif(trim(nfc_normalize(company_name), characters), '') AS member_name
FROM cdc_customers JOIN white_space ON true WHERE operation IN (2, 4) AND member_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY member_id ORDER BY start_lsn DESC, seq_val DESC, operation DESC, processed_at DESC) = 1
