SELECT transaction_id, transaction_time, product_id, store_id, quantity, unit_price,
    discount_amount, sales_amount, profit_amount, c.* EXCLUDE (created_at, extract_date)
FROM till_facts f JOIN latest_customers c ON c.customer_id = f.customer_id
