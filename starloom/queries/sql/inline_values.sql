SELECT store_id,
    CASE WHEN status IN ('Pending', 'Shipped') THEN 'open' WHEN status = 'Delivered' THEN 'won'
        WHEN status IN ('Returned', 'Cancelled') THEN 'lost'
    END AS stage,
    count(*) AS order_count
FROM store_orders GROUP BY ALL
