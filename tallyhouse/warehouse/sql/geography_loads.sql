WITH homes AS (
    SELECT country, region, city, postal_code, address, extracted_at FROM customer_extracts
    UNION ALL SELECT country, region, city, postal_code, address, extracted_at FROM supplier_extracts
    UNION ALL SELECT country, region, city, postal_code, address, extracted_at FROM employee_extracts
), loaded AS (
    FROM homes
    UNION ALL
    SELECT ship_country, ship_region, ship_city, ship_postal_code, ship_address, (SELECT max(extracted_at) FROM homes)
    FROM order_headers WHERE ship_country IS NOT NULL
)
SELECT DISTINCT trim(COLUMNS(* EXCLUDE (extracted_at)), ' '), extracted_at FROM loaded WHERE extracted_at IS NOT NULL
