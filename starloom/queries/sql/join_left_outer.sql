SELECT product_id, extract_date, category_id, category_name
FROM products LEFT JOIN categories USING (category_id)
