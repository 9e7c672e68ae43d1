SELECT *, row_number() OVER (ORDER BY batch, order_id, product_id) AS sales_key
FROM (
    SELECT DISTINCT order_id, product_id,
        CASE WHEN extract_date <= DATE '2024-01-01' THEN 1 ELSE 2 END AS batch
    FROM order_details
)
