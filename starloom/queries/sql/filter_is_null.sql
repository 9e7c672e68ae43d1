SELECT order_id, order_date, status FROM store_orders WHERE shipped_date IS NULL
