WITH seen AS (
    SELECT 'customer' AS dimension, trim(nfc_normalize(customer_id), (FROM white_space)) AS member_id, extracted_at
    FROM customer_extracts
    UNION ALL SELECT 'supplier', supplier_id::VARCHAR, extracted_at FROM supplier_extracts
    UNION ALL SELECT 'employee', employee_id::VARCHAR, extracted_at FROM employee_extracts
    UNION ALL SELECT 'product', product_id::VARCHAR, extracted_at FROM product_extracts
    UNION ALL SELECT 'category', category_id::VARCHAR, extracted_at FROM category_extracts
)
SELECT dimension, member_id, last_seen_at, min(extracted_at) AS missing_since, count(*) AS missed_extracts
FROM (SELECT dimension, member_id, max(extracted_at) AS last_seen_at FROM seen WHERE member_id <> '' GROUP BY ALL)
JOIN (SELECT DISTINCT dimension, extracted_at FROM seen) USING (dimension)
WHERE extracted_at > last_seen_at GROUP BY ALL
