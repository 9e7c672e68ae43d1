SELECT DISTINCT * FROM web_customers
