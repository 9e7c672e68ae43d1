SELECT transaction_id, quantity::BIGINT * if(transaction_type = 'IN', 1, -1) AS stock_change
FROM inventory_transactions
