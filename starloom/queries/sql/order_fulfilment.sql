WITH counted AS (
    SELECT store_id, strftime(order_date, '%Y%m')::INT AS year_month, count(*) AS order_count,
        count(*) FILTER (shipped_date IS NULL) AS unshipped,
        count(*) FILTER (shipped_date < order_date) AS impossible,
        count(*) FILTER (shipped_date >= order_date) AS shipped,
        count(*) FILTER (shipped_date >= order_date AND shipped_date > required_date) AS late,
        list_sort(
            list((epoch_us(shipped_date) - epoch_us(order_date)) / 3600000000)
                FILTER (shipped_date >= order_date)
        ) AS hours
    FROM store_orders GROUP BY 1, 2
)
SELECT * EXCLUDE (hours), hours[ceil(0.5 * shipped)::BIGINT] AS median_hours,
    hours[ceil(0.9 * shipped)::BIGINT] AS p90_hours
FROM counted
