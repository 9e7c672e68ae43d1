SELECT row_number() OVER (ORDER BY extract_date > DATE '2024-01-01', customer_id, extract_date)
        AS customer_key,
    customer_id, (row_number() OVER w)::INT AS version, tracked.*, extract_date AS effective_date,
    coalesce(lead(extract_date) OVER w - 1, DATE '9999-12-31') AS expiry_date,
    lead(extract_date) OVER w IS NULL AS is_current
FROM (
    SELECT *,
        struct_pack(first_name, last_name, email, phone, city, state, country, postal_code)
            AS tracked
    FROM customers
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
