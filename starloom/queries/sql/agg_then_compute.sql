SELECT product_id, sum(quantity::BIGINT * if(transaction_type = 'IN', 1, -1))::BIGINT AS net,
    (unit_price::DECIMAL(24, 2) * net)::DECIMAL(32, 2) AS stock_value
FROM inventory_transactions JOIN latest_products USING (product_id)
GROUP BY product_id, unit_price
