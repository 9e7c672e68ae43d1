WITH sales AS (
    SELECT *, min(transaction_time) OVER (PARTITION BY customer_id) AS first_sale
    FROM till_sales WHERE customer_id IS NOT NULL AND year(transaction_time) BETWEEN 2020 AND 2024
),
activity AS (
    SELECT strftime(first_sale, '%Y%m')::INT AS cohort_month,
        date_diff('month', first_sale, transaction_time)::INT AS months_since,
        count(DISTINCT customer_id) AS active, sum(sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM sales GROUP BY ALL
)
SELECT a.cohort_month, a.months_since, start.active AS cohort_size, a.active AS active_customers,
    a.total_sales, a.active / start.active AS retention
FROM activity a JOIN activity start ON start.cohort_month = a.cohort_month
    AND start.months_since = 0
