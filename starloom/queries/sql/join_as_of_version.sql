SELECT l.order_id, l.product_id, order_date::DATE AS order_day, version, effective_date,
    product_name, category_name, v.unit_price AS list_price
FROM priced_lines l
JOIN store_orders USING (order_id)
LEFT JOIN product_versions v ON v.product_id = l.product_id AND order_date::DATE
    BETWEEN CASE WHEN version = 1 THEN DATE '0001-01-01' ELSE effective_date END AND expiry_date
