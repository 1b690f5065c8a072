SELECT
    order_id,
    order_type AS service,
    sla_target_days AS days_promised,
    actual_completion_days AS days_taken
FROM fact_orders
