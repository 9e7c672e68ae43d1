SELECT rpad(monthname(transaction_time), 9, ' ') AS month_name, category_name AS category,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM till_facts JOIN latest_products USING (product_id)
GROUP BY ALL ORDER BY ALL
