SELECT max(transaction_time) AS last_sale FROM till_sales
