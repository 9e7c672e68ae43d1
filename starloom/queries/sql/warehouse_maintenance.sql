SELECT CASE WHEN year(transaction_time) < 2022 THEN 'archive' ELSE 'live' END AS tier,
    year(transaction_time)::INT AS year, count(*) AS row_count,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    count(*) FILTER (product_id IS NULL OR customer_id IS NULL OR store_id IS NULL)
        AS null_key_rows,
    count(*) FILTER (
        product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
        OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
        OR store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
    ) AS orphan_rows,
    count(*) FILTER (sales_amount + discount_amount <> unit_price::DECIMAL(24, 2) * quantity)
        AS unbalanced_rows
FROM till_sales GROUP BY 1, 2
