WITH used (table_name, column_name, parent, id) AS (
    SELECT 'products', 'category_id', 'categories', category_id FROM products
    UNION ALL SELECT 'stores', 'manager_id', 'employees', manager_id FROM stores
    UNION ALL SELECT 'store_orders', 'employee_id', 'employees', employee_id FROM store_orders
    UNION ALL SELECT 'store_orders', 'customer_id', 'customers', customer_id FROM store_orders
    UNION ALL SELECT 'store_orders', 'store_id', 'stores', store_id FROM store_orders
    UNION ALL SELECT 'till_sales', 'customer_id', 'customers', customer_id FROM till_sales
    UNION ALL SELECT 'till_sales', 'store_id', 'stores', store_id FROM till_sales
    UNION ALL SELECT 'till_sales', 'product_id', 'products', product_id FROM till_sales
    UNION ALL SELECT 'inventory_transactions', 'store_id', 'stores', store_id
    FROM inventory_transactions
    UNION ALL SELECT 'inventory_transactions', 'product_id', 'products', product_id
    FROM inventory_transactions
    UNION ALL SELECT 'order_details', 'product_id', 'products', product_id FROM order_details
    UNION ALL SELECT 'order_details', 'order_id', 'store_orders', order_id FROM order_details
    UNION ALL SELECT 'web_orders', 'customer_id', 'web_customers', customer_id FROM web_orders
    UNION ALL SELECT 'web_order_items', 'product_id', 'products', product_id FROM web_order_items
    UNION ALL SELECT 'web_order_items', 'order_id', 'web_orders', order_id FROM web_order_items
),
known (parent, id) AS (
    SELECT 'categories', category_id FROM categories
    UNION SELECT 'employees', employee_id FROM employees
    UNION SELECT 'customers', customer_id FROM customers
    UNION SELECT 'stores', store_id FROM stores
    UNION SELECT 'products', product_id FROM products
    UNION SELECT 'store_orders', order_id FROM store_orders
    UNION SELECT 'web_customers', customer_id FROM web_customers
    UNION SELECT 'web_orders', order_id FROM web_orders
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL GROUP BY ALL
