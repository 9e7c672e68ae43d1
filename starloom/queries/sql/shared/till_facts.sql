-- The till rows that load: each id is null or known.
SELECT * FROM till_sales
WHERE year(transaction_time) BETWEEN 2020 AND 2024
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM counted_products))
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
    AND (store_id IS NULL OR store_id IN (SELECT store_id FROM stores))
