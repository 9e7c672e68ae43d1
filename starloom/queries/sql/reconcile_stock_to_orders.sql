WITH issued AS (
    SELECT reference_id AS order_id, product_id, store_id, sum(quantity)::BIGINT AS issued_quantity
    FROM inventory_transactions
    WHERE transaction_type = 'OUT'
        AND reference_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
),
ordered AS (
    SELECT order_id, product_id, store_id, quantity::BIGINT AS ordered_quantity
    FROM priced_lines
    JOIN store_orders USING (order_id)
    SEMI JOIN inventory_transactions USING (product_id, store_id)
    WHERE quantity > 0
)
SELECT *,
    CASE WHEN issued_quantity IS NULL THEN 'not_issued'
        WHEN ordered_quantity IS NULL THEN 'not_ordered' ELSE 'quantity_differs'
    END AS problem
FROM ordered FULL JOIN issued USING (order_id, product_id, store_id)
WHERE ordered_quantity IS DISTINCT FROM issued_quantity
