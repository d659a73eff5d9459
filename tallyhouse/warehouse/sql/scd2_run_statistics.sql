WITH loaded AS (
    SELECT 'geography' AS dimension, extracted_at FROM geography_loads
    UNION ALL SELECT 'customer', extracted_at FROM customer_loads
    UNION ALL SELECT 'category', extracted_at FROM category_extracts
    UNION ALL SELECT 'product', extracted_at FROM product_extracts
    UNION ALL SELECT 'supplier', extracted_at FROM supplier_extracts
    UNION ALL SELECT 'employee', extracted_at FROM employee_extracts
), opened AS (
    SELECT 'geography' AS dimension, start_date AS extracted_at, version FROM geography_versions
    UNION ALL SELECT 'customer', start_date, version FROM customer_versions
    UNION ALL SELECT 'category', start_date, version FROM category_versions
    UNION ALL SELECT 'product', start_date, version FROM product_versions
    UNION ALL SELECT 'supplier', start_date, version FROM supplier_versions
    UNION ALL SELECT 'employee', start_date, version FROM employee_versions
)
SELECT dimension, extracted_at, source_rows,
       count(*) FILTER (version = 1) AS new_rows, count(*) FILTER (version > 1) AS changed_rows,
       source_rows - count(version) AS unchanged_rows, changed_rows AS closed_rows, count(version) AS inserted_rows
FROM (SELECT *, count(*) AS source_rows FROM loaded GROUP BY ALL) LEFT JOIN opened USING (dimension, extracted_at)
GROUP BY dimension, extracted_at, source_rows
