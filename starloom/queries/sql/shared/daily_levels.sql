SELECT product_id, store_id, full_date, sum(net)::BIGINT AS net_quantity,
    (sum(sum(net)) OVER (PARTITION BY product_id, store_id ORDER BY full_date))::BIGINT AS level
FROM signed_movements GROUP BY product_id, store_id, full_date
