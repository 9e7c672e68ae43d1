SELECT customer_id, extract_date, concat(first_name, ' ', last_name) AS customer_name FROM customers
