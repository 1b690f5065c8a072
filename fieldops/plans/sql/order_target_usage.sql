SELECT order_id, actual_completion_days / nullif(sla_target_days, 0) AS target_used
FROM fact_orders
