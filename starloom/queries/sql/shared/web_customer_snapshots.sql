-- The web customers that differ between two nightly loads, with the keys that each load gives them.
SELECT *, stored + row_number() OVER (ORDER BY customer_id) AS new_key
FROM (
    SELECT *, count(old) OVER (ORDER BY customer_id) AS old_key, count(old) OVER () AS stored
    FROM (
        SELECT customer_id, arg_max(tracked, extract_date) AS new,
            arg_max(tracked, extract_date) FILTER (extract_date <= DATE '2024-01-01') AS old
        FROM (SELECT *, struct_pack(first_name, last_name, email) AS tracked
            FROM named_web_customers)
        GROUP BY customer_id
    )
)
WHERE old IS DISTINCT FROM new
