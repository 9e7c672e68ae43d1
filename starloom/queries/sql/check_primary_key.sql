SELECT *,
    CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key'
        WHEN distinct_rows = 1 THEN 'repeat' ELSE 'conflict'
    END AS problem
FROM (
    SELECT 'order_details' AS table_name, order_id, product_id, count(*) AS row_count,
        count(DISTINCT line) AS distinct_rows
    FROM order_details line GROUP BY ALL
    UNION ALL
    SELECT 'web_order_items', order_id, product_id, count(*), count(DISTINCT item)
    FROM web_order_items item GROUP BY ALL
)
WHERE row_count > 1 OR problem = 'null_key'
