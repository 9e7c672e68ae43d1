SELECT * FROM stock_facts
