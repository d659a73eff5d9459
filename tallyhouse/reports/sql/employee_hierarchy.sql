WITH RECURSIVE below AS (
    SELECT employee_id, if(reports_to IS NULL, 'rooted', 'orphaned') AS status, [employee_id] AS chain
    FROM newest_employees e ANTI JOIN newest_employees m ON m.employee_id = e.reports_to
    UNION ALL
    SELECT e.employee_id, status, list_append(chain, e.employee_id)
    FROM below b JOIN newest_employees e ON e.reports_to = b.employee_id
)
SELECT employee_id, coalesce(status, 'cyclic') AS status, chain[1] AS top_id, (len(chain) - 1)::INT AS depth, chain
FROM newest_employees LEFT JOIN below USING (employee_id)
