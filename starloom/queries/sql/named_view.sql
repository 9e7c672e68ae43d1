SELECT store_name, sum(sales_amount)::DECIMAL(20, 2) AS total_sales
FROM labelled_till_facts GROUP BY ALL
