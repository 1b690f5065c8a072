SELECT order_id, if(actual_completion_days < 1, 1, actual_completion_days) AS service_days
FROM fact_orders
