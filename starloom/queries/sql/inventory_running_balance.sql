SELECT product_id, store_id, full_date, level - net_quantity AS opening_balance, net_quantity,
    level AS closing_balance
FROM daily_levels
