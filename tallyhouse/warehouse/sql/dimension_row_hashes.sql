WITH members AS (
    SELECT 'category' AS dimension, category_id AS member_id, extracted_at, [category_name, description] AS fields
    FROM category_extracts
    UNION ALL
    SELECT 'supplier', supplier_id, extracted_at,
           [company_name, contact_name, contact_title, address, city, region, postal_code, country,
            phone, fax, home_page]
    FROM supplier_extracts
    UNION ALL
    SELECT 'product', product_id, extracted_at,
           [product_name, supplier_id::VARCHAR, category_id::VARCHAR, quantity_per_unit, unit_price::VARCHAR,
            units_in_stock::VARCHAR, units_on_order::VARCHAR, reorder_level::VARCHAR, if(discontinued, '1', '0')]
    FROM product_extracts
    UNION ALL
    SELECT 'employee', employee_id, extracted_at,
           [employee_id::VARCHAR, last_name, first_name, title, title_of_courtesy, strftime(birth_date, '%Y-%m-%d'),
            strftime(hire_date, '%Y-%m-%d'), address, city, region, postal_code, country, home_phone,
            phone_extension, reports_to::VARCHAR]
    FROM employee_extracts
)
SELECT dimension, member_id, extracted_at,
       sha256(array_to_string(
           [coalesce(trim(field, ' '), if(dimension = 'employee', '', '<NULL>')) FOR field IN fields], '||'
       )) AS row_hash
FROM members
