SELECT * FROM web_order_items WHERE order_id IN (SELECT order_id FROM orders_since_mark)
