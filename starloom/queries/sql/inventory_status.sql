SELECT full_date, product_name, store_name, quantity_on_hand, stock_value
FROM stock_facts JOIN latest_products USING (product_id) JOIN latest_stores USING (store_id)
