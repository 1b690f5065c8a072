SELECT
    order_id,
    actual_completion_days >= sla_target_days AS reached_target,
    actual_completion_days > sla_target_days AS over_target
FROM fact_orders
