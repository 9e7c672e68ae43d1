SELECT order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S.%f') AS iso, order_date::DATE AS as_date,
    order_date AS as_time
FROM store_orders
