WITH sales (channel, sold_at, product_id, quantity, sales_amount, profit_amount) AS (
    SELECT 'order', order_date, product_id, quantity, sales_amount, profit_amount
    FROM priced_lines JOIN store_orders USING (order_id)
    UNION ALL
    SELECT 'web', order_date, product_id, quantity, unit_price::DECIMAL(24, 2) * quantity AS gross,
        round(gross * 0.2, 2)
    FROM web_order_items JOIN web_orders USING (order_id)
    UNION ALL
    SELECT 'till', transaction_time, product_id, quantity, sales_amount, profit_amount
    FROM till_sales
)
SELECT strftime(sold_at, '%Y%m')::INT AS year_month, category_name, channel, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit
FROM sales LEFT JOIN latest_products USING (product_id)
WHERE year(sold_at) BETWEEN 2020 AND 2025 AND abs(sales_amount) <= 99999999.99
GROUP BY ALL
