WITH shipped AS (
    SELECT [ship_country, ship_region, ship_city, ship_postal_code, ship_address] AS spelling, count(*) AS orders
    FROM order_headers WHERE ship_country IS NOT NULL GROUP BY ALL
)
SELECT country, region, city, postal_code, address,
       count(*) AS spellings, coalesce(sum(orders), 0)::BIGINT AS order_count
FROM normalized_addresses a LEFT JOIN shipped s ON a.spelling IS NOT DISTINCT FROM s.spelling
GROUP BY ALL HAVING count(*) > 1
