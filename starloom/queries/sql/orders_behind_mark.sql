WITH dated AS (SELECT * FROM web_orders WHERE year(order_date) BETWEEN 2020 AND 2025)
SELECT order_id, order_date, extract_date, mark, (mark - order_date)::INT AS days_behind,
    total_amount
FROM (
    SELECT *, (SELECT max(order_date) FROM dated e WHERE e.extract_date < o.extract_date) AS mark
    FROM dated o
)
WHERE order_date < mark
