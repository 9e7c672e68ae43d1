SELECT strftime(transaction_time, '%Y%m')::INT AS year_month,
    CASE WHEN customer_id IS NULL THEN 'anonymous' WHEN arrived IS NULL THEN 'unknown'
        WHEN arrived <= extract_date THEN 'kept' ELSE 'repaired'
    END AS outcome,
    count(*) AS fact_rows, count(arrived) AS keyed_rows,
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM till_sales
LEFT JOIN (SELECT customer_id, min(extract_date) AS arrived FROM customers GROUP BY 1)
    USING (customer_id)
GROUP BY ALL
