SELECT
    message_id,
    changed_at::DATE - order_date AS age_days,
    order_date + if(
        sla_target_days BETWEEN DATE '0001-01-01' - order_date AND DATE '9999-12-31' - order_date,
        sla_target_days,
        NULL
    )::INT AS due_date
FROM order_feed
