SELECT transaction_time::DATE AS full_date, product_name,
    concat(first_name, ' ', last_name) AS customer_name, store_name, quantity, sales_amount,
    profit_amount
FROM till_facts
JOIN latest_products USING (product_id)
JOIN latest_customers USING (customer_id)
JOIN latest_stores USING (store_id)
