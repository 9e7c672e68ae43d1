SELECT 'till_sales' AS table_name, strftime(transaction_time, '%Y%m')::INT AS year_month,
    count(*) AS row_count
FROM till_sales GROUP BY ALL
UNION ALL
SELECT 'inventory_transactions', strftime(transaction_date, '%Y%m')::INT, count(*)
FROM inventory_transactions GROUP BY ALL
