WITH changed AS (
    SELECT * FROM stock_facts ANTI JOIN first_run_stock
        USING (full_date, product_id, store_id, quantity_on_hand, quantity_received, quantity_sold)
)
SELECT *, 'kept' AS outcome FROM first_run_stock ANTI JOIN changed USING (full_date, product_id, store_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN first_run_stock USING (full_date, product_id, store_id)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN first_run_stock USING (full_date, product_id, store_id)
