SELECT * FROM customer_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY customer_id)
