-- The products that differ between two nightly loads, with the keys that each load gives them.
SELECT product_id, old, new, old_key,
    (SELECT count(*) FROM first_run_products) + row_number() OVER (ORDER BY product_id) AS new_key
FROM (
    SELECT product_id, struct_pack(product_name, category_name, unit_price) AS new
    FROM latest_products
)
LEFT JOIN (
    SELECT product_id, struct_pack(product_name, category_name, unit_price) AS old,
        row_number() OVER (ORDER BY product_id) AS old_key
    FROM first_run_products
) USING (product_id)
WHERE old IS DISTINCT FROM new
