SELECT net_sales, order_count,
       ((sign(net_sales) * ((2 * abs(net_sales * 100)::HUGEINT + order_count) // nullif(2 * order_count, 0)))
           ::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS average_order_value
FROM dash_sales_overview
