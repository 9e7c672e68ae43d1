-- The order lines that load. One is `early` if all that it needs had arrived by the first run.
SELECT l.order_id, l.product_id, o.customer_id, o.employee_id, o.store_id, o.order_date,
    o.order_date::DATE - DATE '2019-12-31' AS date_key,
    l.quantity, l.unit_price, l.gross, l.extract_date,
    l.discount_amount::DECIMAL(10, 2) AS discount_amount,
    l.sales_amount::DECIMAL(10, 2) AS sales_amount,
    l.cost_amount::DECIMAL(10, 2) AS cost_amount,
    l.profit_amount::DECIMAL(10, 2) AS profit_amount,
    greatest(l.extract_date, o.extract_date, p.seen, c.seen, e.seen, s.seen) AS complete_on,
    complete_on <= DATE '2024-01-01' AS early
FROM priced_lines l
JOIN store_orders o USING (order_id)
JOIN (SELECT product_id, min(extract_date) AS seen FROM counted_products GROUP BY 1) p
    USING (product_id)
JOIN (SELECT customer_id, min(extract_date) AS seen FROM customers GROUP BY 1) c USING (customer_id)
JOIN (SELECT employee_id, min(extract_date) AS seen FROM employees GROUP BY 1) e USING (employee_id)
JOIN (SELECT store_id, min(extract_date) AS seen FROM stores GROUP BY 1) s USING (store_id)
WHERE year(o.order_date) BETWEEN 2020 AND 2025 AND l.discount IS NOT NULL AND NOT l.overflows
