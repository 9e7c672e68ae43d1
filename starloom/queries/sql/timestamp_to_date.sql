SELECT order_id, order_date::DATE AS order_day, order_day - DATE '2019-12-31' AS date_key
FROM store_orders
