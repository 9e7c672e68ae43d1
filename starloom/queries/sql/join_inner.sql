SELECT l.*, order_date, store_id FROM order_details l JOIN store_orders USING (order_id)
