SELECT order_id, product_id,
    (unit_price::DECIMAL(24, 2) * quantity)::DECIMAL(22, 2) AS gross_amount,
    (gross_amount * (1 - discount))::DECIMAL(30, 4) AS exact_sales, -exact_sales AS reversal
FROM order_details
