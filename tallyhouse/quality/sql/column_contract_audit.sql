WITH limits(tables, columns, length_limit) AS (
    VALUES (['customer'], ['customer_id'], 10),
           (['customer', 'supplier'],
            ['company_name', 'contact_name', 'contact_title', 'city', 'region', 'country'], 100),
           (['customer', 'supplier'], ['address'], 255),
           (['customer', 'supplier'], ['postal_code'], 20),
           (['customer', 'supplier'], ['phone', 'fax'], 50),
           (['employee'], ['last_name', 'first_name', 'postal_code'], 20),
           (['employee'], ['title', 'city', 'region', 'country'], 50),
           (['employee'], ['title_of_courtesy', 'home_phone'], 30),
           (['employee'], ['address'], 100),
           (['employee'], ['phone_extension'], 10),
           (['product'], ['product_name'], 255),
           (['product'], ['quantity_per_unit'], 100),
           (['category'], ['category_name'], 100)
), limited AS (
    SELECT entity, unnest(columns) AS column_name, length_limit FROM (SELECT unnest(tables) AS entity, * FROM limits)
), extracted(entity, fields) AS (
    SELECT 'customer', to_json(t) FROM customer_extracts t
    UNION ALL SELECT 'supplier', to_json(t) FROM supplier_extracts t
    UNION ALL SELECT 'employee', to_json(t) FROM employee_extracts t
    UNION ALL SELECT 'product', to_json(t) FROM product_extracts t
    UNION ALL SELECT 'category', to_json(t) FROM category_extracts t
)
SELECT entity || '_extracts' AS table_name, column_name, length_limit, count(fields) AS checked_rows,
       count(fields) - count(fields ->> column_name) AS null_rows,
       count(*) FILTER (length(fields ->> column_name) > length_limit) AS too_long_rows,
       max(length(fields ->> column_name))::INT AS longest
FROM limited LEFT JOIN extracted USING (entity) GROUP BY ALL
