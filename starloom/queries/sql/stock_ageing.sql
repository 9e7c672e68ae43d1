WITH running AS (
    SELECT *, sum(greatest(net, 0)) OVER so_far AS put, sum(greatest(-net, 0)) OVER so_far AS taken,
        sum(greatest(-net, 0)) OVER (PARTITION BY product_id, store_id) AS all_taken
    FROM signed_movements WHERE full_date <= DATE '2025-12-31'
    WINDOW so_far AS (PARTITION BY product_id, store_id ORDER BY transaction_date, transaction_id)
)
SELECT lot.transaction_id, lot.product_id, lot.store_id, lot.full_date AS received_on,
    lot.net AS lot_quantity,
    greatest(least(lot.put - lot.all_taken, lot.net), 0)::BIGINT AS remaining_quantity,
    CASE WHEN taker.net < 0 THEN greatest(taker.full_date, lot.full_date) END AS cleared_on,
    (coalesce(cleared_on, DATE '2025-12-31') - lot.full_date)::INT AS days_held
FROM running lot
LEFT JOIN running taker ON taker.product_id = lot.product_id AND taker.store_id = lot.store_id
    AND taker.taken >= lot.put AND taker.taken + taker.net < lot.put
WHERE lot.net > 0
