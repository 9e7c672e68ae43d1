SELECT order_id, product_id, date_key, customer_id, employee_id, store_id, quantity,
    discount_amount, sales_amount, cost_amount, profit_amount
FROM order_facts
