SELECT strftime(order_date, '%Y%m')::INT AS year_month, count(*) AS fact_rows,
    sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    count(*) AS distinct_keys, 0::BIGINT AS dangling_rows
FROM order_facts GROUP BY year_month
