WITH ends AS (
    SELECT product_id, arg_min(category_name, extract_date) AS earliest,
        arg_max(category_name, extract_date) AS category_now
    FROM counted_products GROUP BY 1
)
SELECT year(transaction_time)::INT AS year, coalesce(p.category_name, earliest) AS category_then,
    category_now, count(*) AS line_count, sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM till_sales t
JOIN ends ON ends.product_id = t.product_id
ASOF LEFT JOIN counted_products p
    ON p.product_id = t.product_id AND transaction_time::DATE >= p.extract_date
GROUP BY ALL
