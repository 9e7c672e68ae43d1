SELECT order_id, dayofweek(order_date)::INT AS day_of_week FROM store_orders
