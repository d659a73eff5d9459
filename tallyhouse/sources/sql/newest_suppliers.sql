SELECT * EXCLUDE (extracted_at) FROM supplier_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
