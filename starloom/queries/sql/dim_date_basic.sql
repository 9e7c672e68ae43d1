SELECT d - DATE '2019-12-31' AS date_key, d AS full_date, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, rpad(monthname(d), 9, ' ') AS month_name,
    day(d)::INT AS day, dayofweek(d)::INT AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
    isodow(d) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT transaction_time::DATE AS day FROM till_sales)
)
