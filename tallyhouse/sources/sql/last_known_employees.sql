SELECT * FROM employee_extracts QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY employee_id)
