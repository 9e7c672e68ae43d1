SELECT order_id, TIMESTAMP '2026-04-01' AS loaded_at,
    (DATE '2026-04-01' - order_date::DATE)::INT AS age_days
FROM store_orders
