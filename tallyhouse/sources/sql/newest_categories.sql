SELECT * EXCLUDE (extracted_at) FROM category_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
