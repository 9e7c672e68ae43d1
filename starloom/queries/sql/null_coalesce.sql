SELECT order_id, coalesce(shipped_date, required_date, order_date) AS best_known_date
FROM store_orders
