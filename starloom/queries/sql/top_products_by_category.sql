WITH totals AS (
    SELECT year(transaction_time)::INT AS year, category_name, product_id, product_name,
        sum(sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM till_sales JOIN latest_products USING (product_id)
    WHERE year BETWEEN 2020 AND 2024 GROUP BY ALL
)
SELECT year, category_name,
    (row_number() OVER (w ORDER BY total_sales DESC, product_id))::INT AS position,
    product_id, product_name, total_sales,
    CASE WHEN sum(total_sales) OVER w > 0
        THEN total_sales::DOUBLE / (sum(total_sales) OVER w)::DOUBLE
    END AS share
FROM totals
WINDOW w AS (PARTITION BY year, category_name)
QUALIFY position <= 10
