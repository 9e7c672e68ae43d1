SELECT customer_id, count(DISTINCT transaction_id) AS receipts,
    sum(sales_amount)::DECIMAL(20, 2) AS total_spent
FROM till_sales GROUP BY ALL
