SELECT order_id, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
    month(order_date)::INT AS month, day(order_date)::INT AS day
FROM store_orders
