SELECT table_name, row_count, total_quantity::BIGINT AS total_quantity,
    total_amount::DECIMAL(20, 2) AS total_amount
FROM (
    SELECT 'dim_date', DATE '2026-01-01' - DATE '2020-01-01', NULL, NULL
    UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM latest_products
    UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM latest_customers
    UNION ALL SELECT 'dim_employee', count(*), NULL, NULL FROM latest_employees
    UNION ALL SELECT 'dim_store', count(*), NULL, NULL FROM latest_stores
    UNION ALL SELECT 'fact_sales', count(*), sum(quantity), sum(sales_amount) FROM order_facts
    UNION ALL
    SELECT 'fact_inventory', count(*), sum(quantity_on_hand), sum(stock_value) FROM stock_facts
) AS counted (table_name, row_count, total_quantity, total_amount)
