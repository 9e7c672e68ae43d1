SELECT transaction_time::DATE - DATE '2019-12-31' AS date_key, product_id, customer_id, store_id,
    transaction_id, transaction_time, quantity, unit_price, discount_amount, sales_amount,
    profit_amount
FROM till_facts
