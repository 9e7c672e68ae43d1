SELECT customer_id, count(*) AS number_of_purchases,
    sum(sales_amount)::DECIMAL(20, 2) AS total_spent
FROM till_facts WHERE customer_id IS NOT NULL
GROUP BY ALL ORDER BY total_spent DESC, customer_id
