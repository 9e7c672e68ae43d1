SELECT transaction_id, f.product_id, coalesce(version, 1) AS version, sales_amount
FROM till_facts f
ASOF LEFT JOIN product_versions v
    ON v.product_id = f.product_id AND transaction_time::DATE >= effective_date
WHERE f.product_id IS NOT NULL
