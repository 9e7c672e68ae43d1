SELECT strftime(order_date, '%Y%m')::INT AS year_month, count(*) AS row_count,
    count(DISTINCT product_id) AS product_count, min(order_date) AS first_order,
    max(order_date) AS last_order, sum(gross)::DECIMAL(32, 2) AS gross_amount
FROM priced_lines JOIN store_orders USING (order_id) GROUP BY ALL
