WITH runs (run_day, takes_through) AS (
    VALUES (DATE '2024-01-01', DATE '2024-01-01'), (DATE '2024-01-02', DATE '2024-01-02'),
        (DATE '2024-02-01', DATE '2024-02-01'), (DATE '2026-04-01', DATE '9999-12-31')
),
loaded AS (
    SELECT f.order_id, f.product_id, run_day AS loaded_on, p.unit_price AS list_price, sales_amount
    FROM order_facts f
    ASOF JOIN runs ON complete_on <= takes_through
    ASOF JOIN counted_products p ON f.product_id = p.product_id AND takes_through >= p.extract_date
)
SELECT order_id, product_id, run_day AS received_on, loaded_on,
    CASE WHEN loaded_on IS NULL THEN 'held' WHEN loaded_on = run_day THEN 'loaded' ELSE 'resolved'
    END AS state,
    list_price, sales_amount
FROM (SELECT DISTINCT * FROM order_details)
ASOF JOIN runs ON extract_date <= takes_through
LEFT JOIN loaded USING (order_id, product_id)
