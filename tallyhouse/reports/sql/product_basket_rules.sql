WITH items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT order_id) OVER () AS all_baskets
    FROM order_details WHERE quantity > 0
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_orders, count(*) / a.baskets AS confidence,
       confidence / (b.baskets / b.all_baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, b.all_baskets
HAVING count(*) >= 5 AND count(*) * 10 >= a.baskets
