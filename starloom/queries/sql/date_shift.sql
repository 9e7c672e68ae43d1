SELECT order_id, order_date::DATE - 1 AS day_before, order_date::DATE + 1 AS day_after
FROM store_orders
