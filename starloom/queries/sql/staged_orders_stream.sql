SELECT order_id, customer_id, order_date, product_id, quantity, unit_price,
    (unit_price::DECIMAL(24, 2) * quantity)::DECIMAL(22, 2) AS gross_amount,
    greatest(o.extract_date, i.extract_date) AS paired_on
FROM web_orders o JOIN web_order_items i USING (order_id)
WHERE abs(o.extract_date - i.extract_date) <= 90
