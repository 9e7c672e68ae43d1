SELECT customer_id, name, string_split(name, ' ')[1] AS first_name,
    string_split(name || ' ', ' ')[2] AS last_name
FROM web_customers
