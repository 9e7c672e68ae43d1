SELECT country, city, customer_id FROM latest_customers ORDER BY ALL NULLS LAST
