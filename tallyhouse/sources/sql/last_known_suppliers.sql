SELECT * FROM supplier_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY supplier_id)
