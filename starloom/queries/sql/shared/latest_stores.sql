SELECT * FROM stores QUALIFY extract_date = max(extract_date) OVER (PARTITION BY store_id)
