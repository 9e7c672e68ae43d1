SELECT full_date, product_id, store_id, sum(net)::BIGINT AS quantity_on_hand,
    sum(received)::BIGINT AS quantity_received, sum(sold)::BIGINT AS quantity_sold,
    try_cast(p.unit_price::DECIMAL(24, 2) * quantity_on_hand AS DECIMAL(10, 2)) AS stock_value
FROM signed_movements JOIN latest_products p USING (product_id) JOIN latest_stores USING (store_id)
WHERE year(full_date) BETWEEN 2020 AND 2025
GROUP BY full_date, product_id, store_id, p.unit_price
HAVING stock_value IS NOT NULL
