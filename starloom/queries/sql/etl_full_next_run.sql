SELECT load_run, year(order_date)::INT AS year,
    CASE WHEN early THEN p1.category_name ELSE p2.category_name END AS category_name,
    CASE WHEN early THEN c1.country ELSE c2.country END AS country,
    count(*) AS fact_rows, sum(quantity)::BIGINT AS total_quantity,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM facts_of_two_runs
JOIN latest_products p2 USING (product_id)
JOIN latest_customers c2 USING (customer_id)
LEFT JOIN first_run_products p1 USING (product_id)
LEFT JOIN first_run_customers c1 USING (customer_id)
GROUP BY ALL
