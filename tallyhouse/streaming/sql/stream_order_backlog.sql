SELECT ship_via, count(*) AS open_orders, coalesce(sum(freight), 0)::DECIMAL(22, 4) AS open_freight,
       min(required_date) AS earliest_required
FROM merge_order_headers WHERE shipped_date IS NULL GROUP BY ship_via
