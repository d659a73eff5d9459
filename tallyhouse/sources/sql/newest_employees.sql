SELECT * EXCLUDE (extracted_at) FROM employee_extracts QUALIFY extracted_at = max(extracted_at) OVER ()
