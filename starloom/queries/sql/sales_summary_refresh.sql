SELECT year(transaction_time)::INT AS year, store_id, customer_id, count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit,
    CASE count(*) FILTER (extract_date <= DATE '2023-07-01')
        WHEN count(*) THEN 'kept' WHEN 0 THEN 'inserted' ELSE 'updated'
    END AS outcome
FROM till_sales GROUP BY 1, 2, 3
