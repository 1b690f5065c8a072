SELECT DISTINCT ON (order_id)
    order_id,
    customer_id,
    exchange_id,
    engineer_id,
    strftime(order_date, '%Y%m%d')::BIGINT AS order_date_id,
    order_type,
    status,
    sla_target_days,
    if(status = 'Completed', elapsed_days, NULL) AS actual_completion_days,
    if(status = 'Completed', elapsed_days > sla_target_days, false) AS sla_breached
FROM order_feed
ORDER BY changed_at DESC, message_id DESC
