WITH runs (run, seen) AS (
    VALUES ('first', DATE '2024-01-01'), ('failed', DATE '2024-01-01'), ('retry', DATE '9999-12-31')
),
p AS (SELECT product_id, min(extract_date) AS arrived FROM counted_products GROUP BY 1),
c AS (SELECT customer_id, min(extract_date) AS arrived FROM customers GROUP BY 1),
s AS (SELECT store_id, min(extract_date) AS arrived FROM stores GROUP BY 1),
f AS (
    SELECT greatest(extract_date, p.arrived, c.arrived, s.arrived) AS arrived
    FROM till_facts
    LEFT JOIN p USING (product_id) LEFT JOIN c USING (customer_id) LEFT JOIN s USING (store_id)
)
SELECT run, 'dim_product' AS table_name, (SELECT count(*) FROM p WHERE arrived <= seen) AS row_count
FROM runs
UNION ALL SELECT run, 'dim_customer', (SELECT count(*) FROM c WHERE arrived <= seen) FROM runs
UNION ALL SELECT run, 'dim_store', (SELECT count(*) FROM s WHERE arrived <= seen) FROM runs
UNION ALL SELECT run, 'fact_sales', (SELECT count(*) FROM f WHERE arrived <= seen) FROM runs
