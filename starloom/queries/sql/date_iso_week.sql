SELECT order_id, isoyear(order_date)::INT AS iso_year, week(order_date)::INT AS week
FROM store_orders
