SELECT customer_id, now.email, now.phone, was.email AS old_email, was.phone AS old_phone
FROM latest_customers now JOIN first_run_customers was USING (customer_id)
WHERE now.email <> was.email OR now.phone <> was.phone
