SELECT 'store' AS origin, order_id, customer_id, store_id, order_date, status, created_at
FROM store_orders
UNION ALL
SELECT 'web', order_id, customer_id, NULL, order_date::TIMESTAMP, 'Pending', TIMESTAMP '2026-04-01'
FROM web_orders WHERE order_date IS NOT NULL
