SELECT * REPLACE (
    CASE WHEN order_id IN (SELECT order_id FROM order_details WHERE quantity < 0) THEN 'Returned'
        ELSE status
    END AS status
)
FROM store_orders
