SELECT store_id, product_id, sum(quantity)::BIGINT AS total_quantity,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit
FROM till_sales GROUP BY ALL
