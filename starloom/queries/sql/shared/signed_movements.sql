SELECT *, transaction_date::DATE AS full_date,
    quantity::BIGINT * CASE WHEN transaction_type = 'IN' THEN 1 ELSE -1 END AS net,
    CASE WHEN transaction_type = 'IN' THEN quantity ELSE 0 END AS received,
    CASE WHEN transaction_type = 'OUT' THEN quantity ELSE 0 END AS sold
FROM inventory_transactions
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND transaction_date IS NOT NULL
