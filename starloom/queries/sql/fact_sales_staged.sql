SELECT order_id, product_id, customer_id, order_date - DATE '2019-12-31' AS date_key,
    p.key AS product_key, c.key AS customer_key, quantity, f.unit_price,
    0::DECIMAL(10, 2) AS discount_amount, sales_amount,
    (sales_amount - profit_amount)::DECIMAL(10, 2) AS cost_amount, profit_amount
FROM web_facts f
JOIN (SELECT *, rank() OVER (ORDER BY product_id) AS key FROM latest_products) p USING (product_id)
JOIN (
    SELECT DISTINCT customer_id, dense_rank() OVER (ORDER BY customer_id) AS key
    FROM named_web_customers
) c USING (customer_id)
