SELECT * EXCLUDE (extracted_at) FROM product_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
