SELECT order_id, rpad(dayname(order_date), 9, ' ') AS day_name FROM store_orders
