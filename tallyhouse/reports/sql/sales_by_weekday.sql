WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM sold_lines
)
SELECT year(full_date)::INT AS year_number, isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name,
       isodow(full_date) > 5 AS is_weekend, count(DISTINCT full_date) AS day_count,
       count(*) FILTER (order_id IS NULL) AS idle_days, count(DISTINCT order_id) AS order_count,
       coalesce(sum(net), 0)::DECIMAL(24, 2) AS net_sales
FROM days LEFT JOIN sold_lines USING (full_date) GROUP BY ALL
