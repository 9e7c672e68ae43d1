WITH changes AS (
    SELECT *, struct_pack(product_name, category_name, unit_price) AS tracked FROM counted_products
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY extract_date)
),
months AS (
    SELECT product_id, date_trunc('month', extract_date)::DATE AS effective_date,
        arg_max(tracked, extract_date) AS final, min(extract_date) AS opened,
        count(*) - 1 AS overwrites
    FROM changes GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY opened > DATE '2024-01-01', product_id, opened) AS product_key,
    product_id, (row_number() OVER w)::INT AS version, final.*, effective_date,
    coalesce(lead(effective_date) OVER w - 1, DATE '9999-12-31') AS expiry_date,
    lead(effective_date) OVER w IS NULL AS is_current, overwrites
FROM months
WINDOW w AS (PARTITION BY product_id ORDER BY effective_date)
