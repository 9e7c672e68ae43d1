SELECT * FROM customers QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id)
