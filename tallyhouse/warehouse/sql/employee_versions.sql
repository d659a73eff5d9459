WITH compared AS (
    SELECT * REPLACE (birth_date::DATE AS birth_date, hire_date::DATE AS hire_date),
           ([trim(coalesce(field, ''), ' ')
             FOR field IN [last_name, first_name, title, title_of_courtesy, address, city, region, postal_code,
                           country, home_phone, phone_extension]],
            birth_date::DATE, hire_date::DATE, reports_to) AS tracked
    FROM employee_extracts
), opening AS (
    FROM compared QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at, tracked), extracted_at AS start_date, lead(extracted_at) OVER member AS end_date,
       (end_date IS NULL)::TINYINT AS is_current, row_number() OVER member AS version
FROM opening WINDOW member AS (PARTITION BY employee_id ORDER BY extracted_at)
