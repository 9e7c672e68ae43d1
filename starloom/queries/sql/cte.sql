SELECT store_id, count(*) AS receipts, max(total)::DECIMAL(20, 2) AS largest
FROM (SELECT store_id, transaction_id, sum(sales_amount) AS total FROM till_sales GROUP BY ALL)
GROUP BY ALL
