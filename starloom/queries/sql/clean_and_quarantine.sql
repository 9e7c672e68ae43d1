WITH screened AS (
    SELECT transaction_id,
        translate(
            trim(transaction_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS clean_type,
        concat_ws(
            ',',
            CASE WHEN clean_type NOT IN ('IN', 'OUT') THEN 'type' END,
            CASE WHEN quantity <= 0 THEN 'quantity' END,
            CASE WHEN (year(transaction_date) BETWEEN 2020 AND 2025) IS NOT TRUE THEN 'date' END,
            CASE WHEN product_name IS NULL THEN 'product' END,
            CASE WHEN store_name IS NULL THEN 'store' END
        ) AS reasons
    FROM inventory_transactions
    LEFT JOIN latest_products USING (product_id) LEFT JOIN latest_stores USING (store_id)
)
SELECT transaction_id, clean_type, reasons = '' AS accepted, reasons FROM screened
