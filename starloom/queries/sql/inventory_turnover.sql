WITH tracked AS (
    SELECT product_id, store_id, unnest(generate_series(
        greatest(min(full_date), DATE '2020-01-01'), DATE '2025-12-31', INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM daily_levels GROUP BY product_id, store_id
),
stocked AS (
    SELECT product_id, store_id, year(full_date)::INT AS year, count(*)::INT AS tracked_days,
        avg(greatest(level, 0)) AS average_stock
    FROM tracked ASOF JOIN daily_levels USING (product_id, store_id, full_date) GROUP BY ALL
),
issued AS (
    SELECT product_id, store_id, year(full_date)::INT AS year, sum(sold) AS units
    FROM signed_movements GROUP BY ALL
)
SELECT stocked.*, coalesce(units, 0)::BIGINT AS units_sold,
    units_sold / nullif(average_stock, 0) AS turnover,
    CASE WHEN units > 0 THEN average_stock * tracked_days / units END AS days_of_supply
FROM stocked LEFT JOIN issued USING (product_id, store_id, year)
