SELECT row_number() OVER (ORDER BY extract_date > DATE '2024-01-01', store_id, extract_date)
        AS store_key,
    store_id, (row_number() OVER w)::INT AS version, store_name, manager_id,
    m.employee_key AS manager_key, m.version AS manager_version, city, state, country, postal_code,
    extract_date AS effective_date,
    coalesce(lead(extract_date) OVER w - 1, DATE '9999-12-31') AS expiry_date,
    lead(extract_date) OVER w IS NULL AS is_current
FROM (
    SELECT *, (store_name, manager_id, city, state, country, postal_code) AS tracked FROM stores
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY store_id ORDER BY extract_date)
)
LEFT JOIN employee_versions m
    ON m.employee_id = manager_id AND extract_date BETWEEN m.effective_date AND m.expiry_date
WINDOW w AS (PARTITION BY store_id ORDER BY extract_date)
