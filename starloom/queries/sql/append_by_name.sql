SELECT order_id, product_id, unit_price, quantity, 0::DECIMAL(4, 2) AS discount, extract_date
FROM web_order_items WHERE COLUMNS(*) IS NOT NULL
