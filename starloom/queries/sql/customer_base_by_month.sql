WITH states AS (
    SELECT last_day(first_day) AS month_end, customer_id,
        arg_max_null(country, extract_date) AS country
    FROM range(DATE '2019-12-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS months (first_day)
    JOIN customers ON extract_date <= last_day(first_day)
    GROUP BY ALL
)
SELECT now.month_end, now.country, count(*) AS customers,
    count(*) FILTER (was.customer_id IS NULL) AS new_customers,
    count(was.customer_id) FILTER (was.country IS DISTINCT FROM now.country) AS moved_in
FROM states now
LEFT JOIN states was ON was.customer_id = now.customer_id
    AND last_day(was.month_end + 1) = now.month_end
WHERE year(now.month_end) >= 2020
GROUP BY 1, 2
