SELECT * FROM web_orders
