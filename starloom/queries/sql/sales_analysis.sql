SELECT year(order_date)::INT AS year, rpad(monthname(order_date), 9, ' ') AS month_name,
    product_name, category_name, concat(first_name, ' ', last_name) AS customer_name, store_name,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit
FROM order_facts
JOIN latest_products USING (product_id)
JOIN latest_customers USING (customer_id)
JOIN latest_stores USING (store_id)
GROUP BY ALL
