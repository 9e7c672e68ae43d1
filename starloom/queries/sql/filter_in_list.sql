SELECT order_id, order_date FROM store_orders WHERE dayname(order_date) IN ('Saturday', 'Sunday')
