SELECT order_id, product_id, load_run, quantity, sales_amount, profit_amount FROM facts_of_two_runs
