SELECT full_date, product_id, store_id, quantity_on_hand, quantity_on_order
FROM stock_facts JOIN awaited_deliveries USING (full_date, product_id, store_id)
