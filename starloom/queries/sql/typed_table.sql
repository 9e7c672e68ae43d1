SELECT * FROM latest_employees
