WITH sales AS (
    SELECT unnest(['first', 'open', 'failed']) AS moment, order_date, quantity
    FROM order_facts WHERE early
    UNION ALL SELECT 'second', order_date, quantity FROM facts_of_two_runs
    UNION ALL SELECT 'backfilled', order_date, quantity FROM order_facts
),
stock AS (
    SELECT unnest(['first', 'open', 'failed']) AS moment, full_date, quantity_on_hand
    FROM first_run_stock
    UNION ALL
    SELECT unnest(['second', 'backfilled']), full_date, quantity_on_hand FROM stock_of_two_runs
)
SELECT moment, view_name, year(order_date)::INT AS year, sum(quantity)::BIGINT AS total_quantity
FROM sales, (VALUES ('vw_daily_sales'), ('vw_sales_analysis')) AS views (view_name) GROUP BY ALL
UNION ALL
SELECT moment, 'vw_inventory_status', year(full_date)::INT, sum(quantity_on_hand)::BIGINT
FROM stock GROUP BY ALL
