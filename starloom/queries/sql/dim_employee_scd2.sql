SELECT e.employee_key, e.employee_id, e.version, e.first_name, e.last_name, e.title, e.hire_date,
    e.reports_to, s.employee_key AS supervisor_key, s.version AS supervisor_version,
    e.effective_date, e.expiry_date, e.is_current
FROM employee_versions e
LEFT JOIN employee_versions s
    ON s.employee_id = e.reports_to AND e.effective_date BETWEEN s.effective_date AND s.expiry_date
