SELECT * FROM employees WHERE employee_id IN (SELECT reports_to FROM employees)
