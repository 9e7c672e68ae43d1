SELECT DISTINCT customer_id, split_part(name, ' ', 1) AS first_name,
    split_part(name, ' ', 2) AS last_name, email, extract_date
FROM web_customers WHERE name IS NOT NULL
