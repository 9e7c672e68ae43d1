SELECT CASE WHEN early THEN 1 ELSE 2 END AS load_run, order_id, order_date, customer_id,
    product_id, quantity, unit_price, sales_amount, profit_amount
FROM web_facts
WHERE early OR (
    order_id NOT IN (SELECT order_id FROM web_facts WHERE early)
    AND order_date >= ALL (SELECT order_date FROM web_facts WHERE early)
)
