-- The product rows that count: those with a known category.
SELECT p.*, c.category_name FROM products p JOIN categories c USING (category_id)
