SELECT store_id, date_trunc('hour', transaction_time) AS hour_start, count(*) AS line_count,
    count(*) FILTER (extract_date > transaction_time::DATE + 1) AS late_lines,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit
FROM till_sales GROUP BY 1, 2
