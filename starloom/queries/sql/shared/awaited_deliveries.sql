SELECT d.product_id, d.store_id, full_date, count(o.transaction_id) AS open_orders,
    coalesce(sum(o.quantity), 0)::BIGINT AS quantity_on_order
FROM daily_levels d
LEFT JOIN (SELECT * FROM inventory_transactions WHERE transaction_type = 'IN') o
    ON o.product_id = d.product_id AND o.store_id = d.store_id AND o.created_at::DATE <= full_date
    AND full_date < coalesce(o.transaction_date::DATE, DATE 'infinity')
GROUP BY ALL
