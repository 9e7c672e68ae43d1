WITH RECURSIVE chains AS (
    SELECT employee_id, CASE WHEN reports_to IS NULL THEN 'rooted' ELSE 'orphaned' END AS status,
        employee_id AS top_id, 0 AS depth
    FROM latest_employees
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, status, top_id, depth + 1
    FROM chains JOIN latest_employees e ON e.reports_to = chains.employee_id
)
SELECT employee_id, coalesce(status, 'loop') AS chain_status, top_id, depth,
    (
        SELECT count(*) FROM latest_employees r
        WHERE r.reports_to = e.employee_id AND r.employee_id <> e.employee_id
    ) AS direct_reports
FROM latest_employees e LEFT JOIN chains USING (employee_id)
