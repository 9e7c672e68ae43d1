WITH added AS (
    SELECT table_name, date_trunc('month', extract_date) AS month, count(*) AS n
    FROM (
        SELECT 'order_details' AS table_name, extract_date FROM priced_lines
        UNION ALL SELECT 'inventory_transactions', extract_date FROM inventory_transactions
        UNION ALL SELECT 'till_sales', extract_date FROM till_sales
    )
    GROUP BY ALL
),
totals AS (
    SELECT table_name, strftime(month, '%Y%m')::INT AS year_month, coalesce(n, 0) AS rows_added,
        (sum(n) OVER (PARTITION BY table_name ORDER BY month))::BIGINT AS total_rows
    FROM (
        SELECT table_name,
            unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM added GROUP BY table_name
    )
    LEFT JOIN added USING (table_name, month)
)
SELECT *,
    rows_added / lag(total_rows) OVER (PARTITION BY table_name ORDER BY year_month) AS growth_rate
FROM totals
