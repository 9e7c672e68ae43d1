SELECT full_date, product_id, store_id, sum(net)::BIGINT AS quantity_on_hand,
    sum(received)::BIGINT AS quantity_received, sum(sold)::BIGINT AS quantity_sold,
    try_cast(p.unit_price::DECIMAL(24, 2) * quantity_on_hand AS DECIMAL(10, 2)) AS stock_value
FROM signed_movements m JOIN first_run_products p USING (product_id)
WHERE m.extract_date <= DATE '2024-01-01' AND year(full_date) BETWEEN 2020 AND 2025
    AND store_id IN (SELECT store_id FROM stores WHERE extract_date <= DATE '2024-01-01')
GROUP BY full_date, product_id, store_id, p.unit_price
HAVING stock_value IS NOT NULL
