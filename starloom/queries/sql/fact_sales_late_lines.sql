SELECT order_id, product_id,
    CASE WHEN extract_date > DATE '2024-01-01' THEN 'late_line' ELSE 'late_product' END AS cause,
    quantity, sales_amount, profit_amount
FROM order_facts
WHERE NOT early AND order_id IN (SELECT order_id FROM order_facts WHERE early)
