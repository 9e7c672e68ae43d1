WITH sales AS (
    SELECT t.*, country, year(transaction_time)::INT AS year,
        quarter(transaction_time)::INT AS quarter, month(transaction_time)::INT AS month
    FROM till_sales t LEFT JOIN latest_stores USING (store_id)
    WHERE year BETWEEN 2020 AND 2024
)
SELECT ['month', 'quarter', 'year', 'all'][1 + bit_count(grouping(year, quarter, month))]
        AS period_level,
    year, quarter, month, grouping(country) = 1 AS all_countries, country,
    count(DISTINCT transaction_id) AS receipts, count(DISTINCT customer_id) AS customers,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    sum(profit_amount)::DECIMAL(20, 2) AS total_profit
FROM sales GROUP BY ROLLUP (year, quarter, month), ROLLUP (country)
HAVING count(*) > 0
