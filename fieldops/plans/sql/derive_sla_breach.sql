SELECT
    message_id,
    order_id,
    status,
    sla_target_days,
    if(status = 'Completed', elapsed_days, NULL) AS actual_completion_days,
    if(status = 'Completed', elapsed_days > sla_target_days, false) AS sla_breached
FROM order_feed
