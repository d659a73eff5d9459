WITH plain AS (
    SELECT unnest(['staging', 'warehouse']) AS layer, 'dim_date' AS table_name,
           DATE '2030-12-31' - DATE '1990-01-01' + 1 AS row_count, NULL::DECIMAL(24, 2) AS net
    UNION ALL SELECT 'staging', 'dim_geography', count(*), NULL FROM distinct_addresses
    UNION ALL SELECT 'staging', 'dim_customer', count(*), NULL FROM newest_customers
    UNION ALL SELECT 'staging', 'dim_employee', count(*), NULL FROM newest_employees
    UNION ALL SELECT 'staging', 'dim_category', count(*), NULL FROM newest_categories
    UNION ALL SELECT 'staging', 'dim_supplier', count(*), NULL FROM newest_suppliers
    UNION ALL SELECT 'staging', 'dim_product', count(*), NULL FROM newest_products
    UNION ALL SELECT 'staging', 'fact_sales', count(*), coalesce(sum(net_sales), 0) FROM staged_lines
    UNION ALL SELECT 'warehouse', 'fact_sales', count(*), coalesce(sum(net_sales), 0) FROM baseline_lines
)
SELECT layer, table_name, row_count, row_count AS current_rows, net::DECIMAL(24, 2) AS net_sales FROM plain
UNION ALL SELECT 'warehouse', 'dim_geography', count(*), count(*) FILTER (is_current = 1), NULL FROM geography_versions
UNION ALL SELECT 'warehouse', 'dim_customer', count(*), count(*) FILTER (is_current = 1), NULL FROM customer_versions
UNION ALL SELECT 'warehouse', 'dim_employee', count(*), count(*) FILTER (is_current = 1), NULL FROM employee_versions
UNION ALL SELECT 'warehouse', 'dim_category', count(*), count(*) FILTER (is_current = 1), NULL FROM category_versions
UNION ALL SELECT 'warehouse', 'dim_supplier', count(*), count(*) FILTER (is_current = 1), NULL FROM supplier_versions
UNION ALL SELECT 'warehouse', 'dim_product', count(*), count(*) FILTER (is_current = 1), NULL FROM product_versions
