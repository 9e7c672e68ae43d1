SELECT table_name, rule, row_id, extract_date, size::DECIMAL(22, 2) AS measured
FROM (
    SELECT 'customers', 'address', customer_id, extract_date, length(rtrim(address, ' ')), 200
    FROM customers
    UNION ALL
    SELECT 'stores', 'address', store_id, extract_date, length(rtrim(address, ' ')), 200 FROM stores
    UNION ALL
    SELECT 'web_customers', 'first_name', customer_id, extract_date,
        length(split_part(name, ' ', 1)), 50
    FROM web_customers
    UNION ALL
    SELECT 'web_customers', 'last_name', customer_id, extract_date,
        length(split_part(name, ' ', 2)), 50
    FROM web_customers
    UNION ALL
    SELECT 'order_details', 'gross_amount', order_id, extract_date,
        unit_price::DECIMAL(24, 2) * quantity, 99999999.99
    FROM order_details
    UNION ALL
    SELECT 'web_order_items', 'gross_amount', order_id, extract_date,
        unit_price::DECIMAL(24, 2) * quantity, 99999999.99
    FROM web_order_items
) AS sizes (table_name, rule, row_id, extract_date, size, bound)
WHERE abs(size) > bound
