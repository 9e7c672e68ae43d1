SELECT category_name, c.country, title, store_name, sum(quantity)::BIGINT AS total_quantity,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit
FROM order_facts
JOIN latest_products USING (product_id)
JOIN latest_customers c USING (customer_id)
JOIN latest_employees USING (employee_id)
JOIN latest_stores USING (store_id)
GROUP BY ALL
