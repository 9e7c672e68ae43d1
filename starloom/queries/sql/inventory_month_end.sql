WITH month_ends AS (
    SELECT last_day(first_day) AS month_end
    FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS months (first_day)
),
levels AS (
    SELECT product_id, store_id, month_end, sum(net_quantity)::BIGINT AS quantity_on_hand
    FROM daily_levels JOIN month_ends ON full_date <= month_end GROUP BY ALL
)
SELECT l.*, coalesce(p.unit_price, earliest.unit_price) AS list_price,
    (list_price::DECIMAL(24, 2) * quantity_on_hand)::DECIMAL(32, 2) AS stock_value
FROM levels l
ASOF LEFT JOIN products p ON p.product_id = l.product_id AND l.month_end >= p.extract_date
LEFT JOIN (
    SELECT product_id, arg_min(unit_price, extract_date) AS unit_price FROM products GROUP BY 1
) earliest ON earliest.product_id = l.product_id
