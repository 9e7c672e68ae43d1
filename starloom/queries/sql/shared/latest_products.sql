SELECT * FROM counted_products
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY product_id)
