WITH staged AS (SELECT * FROM web_orders WHERE order_date >= DATE '1900-01-01')
SELECT *, rows_read - rows_written AS rows_dropped
FROM (
    SELECT 'stg_orders', count(*), (SELECT count(*) FROM staged) FROM web_orders
    UNION ALL
    SELECT 'stg_order_items', count(*), count(*) FILTER (order_id IN (SELECT order_id FROM staged))
    FROM web_order_items
    UNION ALL
    SELECT 'dim_customer', count(*), count(DISTINCT customer_id) FILTER (name IS NOT NULL)
    FROM web_customers
    UNION ALL
    SELECT 'fact_sales', count(*), (SELECT count(*) FROM web_facts)
    FROM web_order_items JOIN staged USING (order_id)
) AS steps (step, rows_read, rows_written)
