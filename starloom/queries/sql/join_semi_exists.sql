SELECT * FROM store_orders
WHERE EXISTS (SELECT 1 FROM inventory_transactions WHERE reference_id = order_id)
