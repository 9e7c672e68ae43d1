SELECT row_number() OVER (ORDER BY effective_date > DATE '2024-01-01', product_id, version)
    AS product_key, *
FROM product_versions
