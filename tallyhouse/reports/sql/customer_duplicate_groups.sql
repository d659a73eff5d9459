WITH RECURSIVE accounts AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           [trim(nfc_normalize(coalesce(field, '')), characters)
            FOR field IN [address, city, region, postal_code, country]] AS place
    FROM newest_customers JOIN white_space ON true
), links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts a JOIN accounts b USING (place) WHERE place[1] <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (digits) WHERE length(digits) >= 7
), reach AS (
    SELECT customer_id, customer_id AS member FROM accounts
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
