SELECT product_id, store_id, sum(net)::BIGINT AS stock_level, count(*) AS movements,
    sum(net) <= 0 AS out_of_stock, max(transaction_date) AS last_movement,
    last(transaction_id ORDER BY transaction_date, transaction_id) AS last_transaction_id
FROM signed_movements GROUP BY 1, 2
