SELECT table_name, dimension, id, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT 'fact_sales' AS table_name, quantity,
        unnest(['product', 'store', 'customer', 'employee']) AS dimension,
        unnest([product_id, store_id, customer_id, employee_id]) AS id
    FROM order_facts
    UNION ALL
    SELECT 'fact_inventory', quantity_on_hand,
        unnest(['product', 'store']), unnest([product_id, store_id])
    FROM stock_facts
)
GROUP BY ALL
