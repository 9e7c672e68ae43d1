SELECT product_id, (2 * received - total)::BIGINT AS net, received, sold
FROM (
    SELECT product_id, sum(quantity) AS total,
        coalesce(sum(quantity) FILTER (transaction_type = 'IN'), 0)::BIGINT AS received,
        coalesce(sum(quantity) FILTER (transaction_type = 'OUT'), 0)::BIGINT AS sold
    FROM inventory_transactions GROUP BY 1
)
