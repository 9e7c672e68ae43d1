WITH changes AS (
    SELECT *, (first_name, last_name, email, phone, city, state, country, postal_code) AS tracked
    FROM customers
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT order_id, customer_id, version, effective_date
FROM store_orders
LEFT JOIN (
    SELECT customer_id, count(*)::INT AS version, max(extract_date) AS effective_date
    FROM changes GROUP BY 1
) USING (customer_id)
