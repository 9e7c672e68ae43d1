SELECT product_id, (row_number() OVER w)::INT AS version, product_name, category_name, unit_price,
    extract_date AS effective_date,
    coalesce(lead(extract_date) OVER w - 1, DATE '9999-12-31') AS expiry_date,
    lead(extract_date) OVER w IS NULL AS is_current
FROM (
    SELECT *, (product_name, category_name, unit_price) AS tracked FROM counted_products
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY extract_date)
)
WINDOW w AS (PARTITION BY product_id ORDER BY extract_date)
