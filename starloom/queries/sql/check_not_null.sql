SELECT table_name, unnest(names) AS column_name, total_rows,
    total_rows - unnest(filled) AS null_rows,
    null_rows = 0 AS passed
FROM (
    SELECT 'store_orders', count(*), ['customer_id', 'employee_id', 'store_id', 'order_date'],
        [count(customer_id), count(employee_id), count(store_id), count(order_date)]
    FROM store_orders
    UNION ALL
    SELECT 'order_details', count(*), ['quantity', 'discount'], [count(quantity), count(discount)]
    FROM order_details
    UNION ALL
    SELECT 'inventory_transactions', count(*), ['store_id', 'product_id', 'transaction_date'],
        [count(store_id), count(product_id), count(transaction_date)]
    FROM inventory_transactions
    UNION ALL
    SELECT 'products', count(*), ['category_id'], [count(category_id)] FROM products
    UNION ALL
    SELECT 'web_orders', count(*), ['customer_id', 'order_date'],
        [count(customer_id), count(order_date)]
    FROM web_orders
    UNION ALL
    SELECT 'web_order_items', count(*), ['order_id', 'product_id', 'quantity', 'unit_price'],
        [count(order_id), count(product_id), count(quantity), count(unit_price)]
    FROM web_order_items
    UNION ALL
    SELECT 'web_customers', count(*), ['name'], [count(name)] FROM web_customers
) AS counted (table_name, total_rows, names, filled)
