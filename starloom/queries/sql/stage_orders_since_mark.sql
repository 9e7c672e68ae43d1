SELECT mark, o.order_id, customer_id, order_date, total_amount, i.order_id IS NOT NULL AS has_item,
    product_id, quantity, unit_price
FROM orders_since_mark o LEFT JOIN web_order_items i ON i.order_id = o.order_id
