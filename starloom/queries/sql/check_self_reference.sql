SELECT employee_id, extract_date, reports_to, supervisor_first_seen,
    CASE WHEN supervisor_first_seen IS NULL THEN 'missing' ELSE 'late' END AS problem
FROM (
    SELECT *, (SELECT min(extract_date) FROM employees s WHERE s.employee_id = e.reports_to)
        AS supervisor_first_seen
    FROM employees e WHERE reports_to IS NOT NULL
)
WHERE (supervisor_first_seen <= extract_date) IS NOT TRUE
