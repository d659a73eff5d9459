SELECT * EXCLUDE (extracted_at) FROM customer_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
