WITH lines AS (
    SELECT customer_id, net, year(full_date) * 4 + quarter(full_date) - 1 AS period,
           min(period) OVER (PARTITION BY customer_id) AS first_period
    FROM sold_lines WHERE customer_id <> '' AND full_date IS NOT NULL
), cohorts AS (
    SELECT first_period, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY first_period
)
SELECT first_period // 4 || '-Q' || first_period % 4 + 1 AS cohort, (period - first_period)::INT AS quarters_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, sum(net)::DECIMAL(24, 2) AS net_sales
FROM lines JOIN cohorts USING (first_period) GROUP BY ALL
