SELECT table_name, email, count(*) AS holders, min(customer_id) AS first_customer_id,
    max(customer_id) AS last_customer_id
FROM (
    SELECT 'customers' AS table_name, customer_id, email FROM latest_customers
    UNION ALL
    SELECT 'web_customers', customer_id, arg_max_null(email, extract_date)
    FROM web_customers GROUP BY ALL
)
WHERE email IS NOT NULL GROUP BY ALL HAVING holders > 1
