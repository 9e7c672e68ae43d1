SELECT product_id, CASE WHEN old IS NULL THEN 'insert' ELSE 'change' END AS action,
    old.product_name AS old_name, new.product_name AS new_name,
    old.category_name AS old_category, new.category_name AS new_category,
    old.unit_price AS old_price, new.unit_price AS new_price
FROM product_snapshots
