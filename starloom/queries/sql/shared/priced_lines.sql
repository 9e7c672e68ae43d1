-- Distinct order lines with their amounts rounded to cents, whether or not those fit.
SELECT *, unit_price::DECIMAL(24, 2) * quantity AS gross,
    round(gross * discount, 2) AS discount_amount,
    round(gross * (1 - discount), 2) AS sales_amount,
    round(gross * 0.7, 2) AS cost_amount,
    round(gross * (1 - discount) * 0.3, 2) AS profit_amount,
    greatest(abs(discount_amount), abs(sales_amount), abs(cost_amount), abs(profit_amount))
        > 99999999.99 AS overflows
FROM (SELECT DISTINCT * FROM order_details)
