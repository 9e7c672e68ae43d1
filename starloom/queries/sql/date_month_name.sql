SELECT order_id, rpad(monthname(order_date), 9, ' ') AS month_name FROM store_orders
