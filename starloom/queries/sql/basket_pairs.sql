WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_details)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5
