SELECT * FROM web_orders WHERE order_date >= (SELECT max(transaction_time)::DATE FROM till_sales)
