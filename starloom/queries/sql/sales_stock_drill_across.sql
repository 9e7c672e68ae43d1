WITH ordered AS (
    SELECT strftime(order_date, '%Y%m')::INT AS year_month, store_id, category_name,
        sum(quantity) AS units
    FROM priced_lines JOIN store_orders USING (order_id) JOIN latest_products USING (product_id)
    WHERE store_id IS NOT NULL GROUP BY ALL
),
moved AS (
    SELECT strftime(full_date, '%Y%m')::INT AS year_month, store_id, category_name,
        sum(received) AS received, sum(sold) AS issued
    FROM signed_movements JOIN latest_products USING (product_id)
    WHERE transaction_type IN ('IN', 'OUT') GROUP BY ALL
)
SELECT year_month, store_id, category_name, coalesce(units, 0)::BIGINT AS units_ordered,
    coalesce(received, 0)::BIGINT AS units_received, coalesce(issued, 0)::BIGINT AS units_issued,
    CASE WHEN received > 0 THEN issued / received END AS sell_through
FROM ordered FULL JOIN moved USING (year_month, store_id, category_name)
WHERE year_month BETWEEN 202001 AND 202512
