SELECT order_id, customer_id, NULL::BIGINT AS employee_id, NULL::BIGINT AS store_id,
    order_date::TIMESTAMP AS order_date, NULL::TIMESTAMP AS required_date,
    NULL::TIMESTAMP AS shipped_date, 'Pending' AS status, TIMESTAMP '2026-04-01' AS created_at,
    extract_date
FROM web_orders
