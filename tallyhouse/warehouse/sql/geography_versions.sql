SELECT * EXCLUDE (extracted_at), min(extracted_at) AS start_date, NULL::TIMESTAMP AS end_date,
       1::TINYINT AS is_current, 1::BIGINT AS version
FROM geography_loads GROUP BY country, region, city, postal_code, address
