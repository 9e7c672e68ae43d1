SELECT new_key AS customer_key, customer_id, 1 AS version, new.*,
    DATE '2026-04-01' AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM web_customer_snapshots WHERE old IS NULL
