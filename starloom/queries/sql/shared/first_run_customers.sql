SELECT * FROM customers WHERE extract_date <= DATE '2024-01-01'
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id)
