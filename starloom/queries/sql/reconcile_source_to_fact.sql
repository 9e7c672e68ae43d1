SELECT o.order_date::DATE AS order_day, count(*) AS source_rows,
    sum(l.quantity)::BIGINT AS source_quantity, sum(l.gross)::DECIMAL(32, 2) AS source_gross,
    count(f.quantity) AS fact_rows, coalesce(sum(f.quantity), 0)::BIGINT AS fact_quantity,
    coalesce(sum(f.gross), 0)::DECIMAL(32, 2) AS fact_gross,
    (source_gross - fact_gross)::DECIMAL(32, 2) AS gross_difference,
    (source_rows, source_quantity, source_gross) = (fact_rows, fact_quantity, fact_gross) AS matches
FROM priced_lines l
LEFT JOIN store_orders o USING (order_id)
LEFT JOIN order_facts f USING (order_id, product_id)
GROUP BY 1
