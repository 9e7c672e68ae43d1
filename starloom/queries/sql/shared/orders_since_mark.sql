SELECT (SELECT coalesce(max(transaction_time)::DATE, DATE '1900-01-01') FROM till_sales) AS mark, *
FROM web_orders
WHERE order_date >= mark
