WITH compared AS (
    SELECT *, [trim(field, ' ') FOR field IN [company_name, contact_name, contact_title, address, city, region,
                                              postal_code, country, phone, fax, home_page]] AS tracked
    FROM supplier_extracts
), opening AS (
    FROM compared QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY supplier_id ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at, tracked), extracted_at AS start_date, lead(extracted_at) OVER member AS end_date,
       (end_date IS NULL)::TINYINT AS is_current, row_number() OVER member AS version
FROM opening WINDOW member AS (PARTITION BY supplier_id ORDER BY extracted_at)
