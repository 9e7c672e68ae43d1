SELECT new_key AS product_key, product_id, 1 AS version, new.*,
    DATE '2026-04-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM product_snapshots WHERE old IS NULL
