WITH headers AS (
    SELECT order_id AS batch_ref, order_date::TIMESTAMP AS order_date,
        row_number() OVER (ORDER BY order_id) + (
            SELECT coalesce(max(order_id), 0)
            FROM (SELECT order_id FROM store_orders UNION ALL SELECT order_id FROM order_details)
        ) AS new_id
    FROM web_orders WHERE order_date IS NOT NULL
),
items AS (
    SELECT * FROM web_order_items
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1
)
SELECT new_id AS order_id, product_id, batch_ref, order_date, 'Pending' AS status, quantity,
    unit_price, CASE WHEN product_id IS NOT NULL THEN 0::DECIMAL(4, 2) END AS discount
FROM headers LEFT JOIN items ON items.order_id = batch_ref
