SELECT full_date - DATE '2019-12-31' AS date_key, product_id, store_id, quantity_on_hand,
    quantity_received, quantity_sold, 0::BIGINT AS quantity_on_order, stock_value
FROM stock_facts
