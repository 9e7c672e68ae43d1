-- The web items that load. One is `early` if all that it needs had arrived by the first run.
SELECT i.order_id, i.product_id, o.customer_id, o.order_date, i.quantity, i.unit_price,
    try_cast(i.unit_price::DECIMAL(24, 2) * i.quantity AS DECIMAL(10, 2)) AS sales_amount,
    round(sales_amount * 0.2, 2)::DECIMAL(10, 2) AS profit_amount,
    greatest(i.extract_date, o.extract_date, p.seen, c.seen) <= DATE '2024-01-01' AS early
FROM web_order_items i
JOIN web_orders o USING (order_id)
JOIN (SELECT product_id, min(extract_date) AS seen FROM counted_products GROUP BY 1) p
    USING (product_id)
JOIN (SELECT customer_id, min(extract_date) AS seen FROM named_web_customers GROUP BY 1) c
    USING (customer_id)
WHERE year(o.order_date) BETWEEN 2020 AND 2025 AND sales_amount IS NOT NULL
