SELECT * FROM employees QUALIFY extract_date = max(extract_date) OVER (PARTITION BY employee_id)
