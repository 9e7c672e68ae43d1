SELECT order_id, product_id, customer_id, employee_id, store_id, date_key,
    p.key AS product_key, c.key AS customer_key, e.key AS employee_key, s.key AS store_key,
    p.unit_price AS list_price, quantity, f.unit_price,
    discount_amount, sales_amount, cost_amount, profit_amount
FROM order_facts f
JOIN (SELECT *, rank() OVER (ORDER BY product_id) AS key FROM latest_products) p USING (product_id)
JOIN (SELECT *, rank() OVER (ORDER BY customer_id) AS key FROM latest_customers) c
    USING (customer_id)
JOIN (SELECT *, rank() OVER (ORDER BY employee_id) AS key FROM latest_employees) e
    USING (employee_id)
JOIN (SELECT *, rank() OVER (ORDER BY store_id) AS key FROM latest_stores) s USING (store_id)
