SELECT * FROM store_orders WHERE order_id NOT IN (SELECT order_id FROM order_details)
