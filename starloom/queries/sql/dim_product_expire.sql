SELECT old_key AS product_key, product_id, 1 AS version, old.*,
    DATE '2024-01-01' AS effective_date, DATE '2026-03-31' AS expiry_date, false AS is_current
FROM product_snapshots WHERE old IS NOT NULL
