SELECT order_id, product_id,
    (unit_price::DECIMAL(24, 2) * quantity)::DECIMAL(22, 2) AS gross_amount,
    'web' AS channel
FROM web_order_items
