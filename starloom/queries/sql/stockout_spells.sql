WITH days AS (
    SELECT *, min(full_date) FILTER (level > 0)
        OVER (PARTITION BY product_id, store_id ORDER BY full_date DESC) AS restocked_date
    FROM daily_levels
)
SELECT product_id, store_id, min(full_date) AS start_date, restocked_date,
    (restocked_date - start_date)::INT AS days_out, min(level) AS lowest_level
FROM days WHERE level <= 0 GROUP BY product_id, store_id, restocked_date
