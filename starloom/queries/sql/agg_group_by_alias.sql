SELECT concat(first_name, ' ', last_name) AS customer_name, count(*) AS namesakes
FROM latest_customers GROUP BY customer_name
