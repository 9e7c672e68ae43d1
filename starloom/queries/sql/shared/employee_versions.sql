SELECT row_number() OVER (ORDER BY extract_date > DATE '2024-01-01', employee_id, extract_date)
        AS employee_key,
    employee_id, (row_number() OVER w)::INT AS version,
    first_name, last_name, title, hire_date, reports_to, extract_date AS effective_date,
    coalesce(lead(extract_date) OVER w - 1, DATE '9999-12-31') AS expiry_date,
    lead(extract_date) OVER w IS NULL AS is_current
FROM (
    SELECT *, (first_name, last_name, title, hire_date, reports_to) AS tracked FROM employees
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employee_id ORDER BY extract_date)
)
WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date)
