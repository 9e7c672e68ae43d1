SELECT * FROM awaited_deliveries
