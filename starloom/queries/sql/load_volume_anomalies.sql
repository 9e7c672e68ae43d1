WITH arrived AS (
    SELECT table_name, extract_date AS day, count(*) AS n
    FROM (
        SELECT 'order_details' AS table_name, extract_date FROM order_details
        UNION ALL SELECT 'inventory_transactions', extract_date FROM inventory_transactions
        UNION ALL SELECT 'web_order_items', extract_date FROM web_order_items
        UNION ALL SELECT 'till_sales', extract_date FROM till_sales
    )
    GROUP BY ALL
),
compared AS (
    SELECT table_name, day AS extract_date, coalesce(n, 0) AS row_count,
        median(row_count) OVER w AS usual_rows
    FROM (
        SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM arrived GROUP BY table_name
    )
    LEFT JOIN arrived USING (table_name, day)
    WINDOW w AS (
        PARTITION BY table_name, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING
            AND 1 PRECEDING
    )
    QUALIFY count(*) OVER w = 8
)
SELECT *, CASE WHEN row_count < usual_rows THEN 'low' ELSE 'high' END AS direction
FROM compared WHERE usual_rows > 0 AND row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2
