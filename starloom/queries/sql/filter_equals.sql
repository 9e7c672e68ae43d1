SELECT * FROM inventory_transactions WHERE transaction_type = 'IN'
