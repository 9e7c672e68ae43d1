WITH weeks AS (
    SELECT store_id, isoyear(transaction_time)::INT AS iso_year,
        week(transaction_time)::INT AS week,
        sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
        coalesce(sum(sales_amount) FILTER (isodow(transaction_time) >= 6), 0)::DECIMAL(20, 2)
            AS weekend_sales
    FROM till_sales WHERE store_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT w.*, p.total_sales AS prior_year_sales,
    CASE WHEN p.total_sales > 0 THEN (w.total_sales - p.total_sales)::DOUBLE / p.total_sales::DOUBLE
    END
        AS growth
FROM weeks w
LEFT JOIN weeks p ON p.store_id = w.store_id AND p.week = w.week AND p.iso_year = w.iso_year - 1
