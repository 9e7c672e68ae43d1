WITH RECURSIVE teams (head, member) AS (
    SELECT employee_id, employee_id FROM latest_employees
    UNION
    SELECT head, employee_id FROM teams JOIN latest_employees ON reports_to = member
),
own AS (
    SELECT employee_id AS member, sum(gross) AS gross
    FROM priced_lines JOIN store_orders USING (order_id) GROUP BY 1
)
SELECT head AS employee_id,
    coalesce(sum(gross) FILTER (member = head), 0)::DECIMAL(38, 2) AS own_gross,
    count(*) AS team_size, coalesce(sum(gross), 0)::DECIMAL(38, 2) AS team_gross
FROM teams LEFT JOIN own USING (member) GROUP BY head
