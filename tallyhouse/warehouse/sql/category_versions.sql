WITH opening AS (
    SELECT *, [trim(category_name, ' '), trim(description, ' ')] AS tracked FROM category_extracts
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY category_id ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at, tracked), extracted_at AS start_date, lead(extracted_at) OVER member AS end_date,
       (end_date IS NULL)::TINYINT AS is_current, row_number() OVER member AS version
FROM opening WINDOW member AS (PARTITION BY category_id ORDER BY extracted_at)
