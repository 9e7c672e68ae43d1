SELECT order_id, product_id, try_cast(COLUMNS('_amount$') AS DECIMAL(10, 2))
FROM order_details JOIN priced_lines USING (order_id, product_id)
