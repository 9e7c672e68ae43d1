SELECT order_id, product_id, gross::DECIMAL(22, 2) AS gross_amount,
    concat_ws(
        ',',
        CASE WHEN order_date IS NULL THEN 'order' END,
        CASE WHEN year(order_date) NOT BETWEEN 2020 AND 2025 THEN 'date' END,
        CASE WHEN order_date IS NOT NULL AND c.last_name IS NULL THEN 'customer' END,
        CASE WHEN order_date IS NOT NULL AND e.last_name IS NULL THEN 'employee' END,
        CASE WHEN order_date IS NOT NULL AND store_name IS NULL THEN 'store' END,
        CASE WHEN product_name IS NULL THEN 'product' END,
        CASE WHEN discount IS NULL THEN 'discount' END,
        CASE WHEN overflows THEN 'overflow' END
    ) AS reasons
FROM priced_lines
LEFT JOIN store_orders USING (order_id)
LEFT JOIN latest_customers c USING (customer_id)
LEFT JOIN latest_employees e USING (employee_id)
LEFT JOIN latest_stores USING (store_id)
LEFT JOIN latest_products USING (product_id)
WHERE reasons <> ''
