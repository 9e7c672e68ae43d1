WITH items AS (
    SELECT order_id, count(*) AS items,
        sum(unit_price::DECIMAL(24, 2) * quantity)::DECIMAL(32, 2) AS items_total,
        bool_or(quantity IS NULL OR unit_price IS NULL) AS has_gap
    FROM web_order_items WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT order_id, total_amount, coalesce(items, 0) AS item_count, items_total,
    (total_amount - items_total)::DECIMAL(32, 2) AS difference,
    CASE WHEN extract_date IS NULL THEN 'no_order'
        WHEN item_count = 0 THEN 'no_items'
        WHEN total_amount IS NULL OR has_gap THEN 'incomplete'
        WHEN difference <> 0 THEN 'differs'
    END AS problem
FROM web_orders FULL JOIN items USING (order_id)
WHERE problem IS NOT NULL
