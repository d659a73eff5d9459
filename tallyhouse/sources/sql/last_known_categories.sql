SELECT * FROM category_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY category_id)
