SELECT * FROM web_orders WHERE extract_date > DATE '2024-01-01'
