WITH RECURSIVE held AS (
    SELECT DISTINCT struct_pack(origin, customer_id) AS account, kind, value
    FROM (
        SELECT 'retail', customer_id, 'phone', trim(phone, ' ') FROM customers
        UNION ALL
        SELECT origin, customer_id, 'email',
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM (
            SELECT 'retail' AS origin, customer_id, email FROM customers
            UNION ALL SELECT 'web', customer_id, email FROM web_customers
        )
    ) AS contacts (origin, customer_id, kind, value)
),
spokes AS (
    SELECT account AS a,
        min(account) OVER (PARTITION BY kind, value) AS b FROM held WHERE value <> ''
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (first, account) AS (
    SELECT DISTINCT account, account FROM held ANTI JOIN links ON a = account AND b < a
    UNION
    SELECT first, b FROM reached JOIN links ON a = account
)
SELECT account.origin, account.customer_id, first.origin AS group_origin,
    first.customer_id AS group_customer_id, count(*) OVER (PARTITION BY first) AS group_size
FROM (SELECT account, min(first) AS first FROM reached GROUP BY account)
