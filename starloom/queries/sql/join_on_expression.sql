SELECT order_id, order_date::DATE - DATE '2019-12-31' AS date_key,
    quarter(order_date)::INT AS quarter, isodow(order_date) >= 6 AS is_weekend
FROM store_orders WHERE year(order_date) BETWEEN 2020 AND 2025
