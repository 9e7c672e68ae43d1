SELECT * FROM stock_of_two_runs
