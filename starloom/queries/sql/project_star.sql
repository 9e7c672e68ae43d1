SELECT i.*, order_date FROM web_order_items i JOIN web_orders USING (order_id)
