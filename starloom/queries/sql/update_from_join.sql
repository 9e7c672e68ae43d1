SELECT i.* REPLACE (coalesce(unit_price, list_price) AS unit_price)
FROM web_order_items i
LEFT JOIN (SELECT product_id, arg_max(unit_price, extract_date) AS list_price
    FROM products GROUP BY 1)
    USING (product_id)
