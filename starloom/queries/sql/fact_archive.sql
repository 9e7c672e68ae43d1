SELECT CASE WHEN transaction_time < DATE '2024-01-15' THEN 'archive' ELSE 'live' END AS tier,
    strftime(transaction_time, '%Y%m')::INT AS year_month, count(*) AS row_count,
    count(DISTINCT transaction_id) AS receipts, sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM till_sales
WHERE extract_date <= DATE '2024-01-01' OR transaction_id NOT IN (
    SELECT transaction_id FROM till_sales WHERE extract_date <= DATE '2024-01-01'
)
GROUP BY ALL
