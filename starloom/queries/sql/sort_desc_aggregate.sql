SELECT customer_id, sum(total_amount)::DECIMAL(20, 2) AS total_charged
FROM web_orders GROUP BY ALL ORDER BY total_charged DESC NULLS FIRST, customer_id NULLS LAST
