WITH RECURSIVE teams AS (
    SELECT employee_id, employee_id AS member FROM newest_employees
    UNION
    SELECT t.employee_id, e.employee_id FROM teams t JOIN newest_employees e ON e.reports_to = t.member
), sold AS (
    SELECT employee_id AS member, sum(net) AS net, count(DISTINCT order_id) AS orders FROM sold_lines GROUP BY ALL
)
SELECT employee_id, count(*) AS team_size,
       coalesce(sum(net) FILTER (member = employee_id), 0)::DECIMAL(24, 2) AS own_net_sales,
       coalesce(sum(net), 0)::DECIMAL(24, 2) AS team_net_sales, coalesce(sum(orders), 0)::BIGINT AS team_orders
FROM teams LEFT JOIN sold USING (member) GROUP BY employee_id
