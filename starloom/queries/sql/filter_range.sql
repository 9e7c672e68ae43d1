SELECT * FROM web_orders WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-01'
