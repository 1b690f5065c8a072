SELECT * FROM fact_orders WHERE status = 'Pending'
