SELECT
    visit_id,
    CASE
        WHEN v.order_id IS NOT NULL AND v.ticket_id IS NOT NULL THEN 'both'
        WHEN v.order_id IS NULL AND v.ticket_id IS NULL THEN 'none'
        WHEN o.order_id IS NOT NULL THEN 'order'
        WHEN t.ticket_id IS NOT NULL THEN 'ticket'
        ELSE 'unknown'
    END AS job_kind,
    coalesce(o.customer_id, t.customer_id) AS customer_id,
    coalesce(o.exchange_id, t.exchange_id) AS exchange_id,
    coalesce(order_type, fault_type) AS job_type,
    visited.full_date - raised.full_date AS wait_days
FROM (SELECT DISTINCT * FROM fact_engineer_visits) AS v
LEFT JOIN (SELECT DISTINCT * FROM fact_orders) AS o
    ON o.order_id = if(v.ticket_id IS NULL, v.order_id, NULL)
LEFT JOIN (SELECT DISTINCT * FROM fact_fault_tickets) AS t
    ON t.ticket_id = if(v.order_id IS NULL, v.ticket_id, NULL)
LEFT JOIN dim_date AS visited ON visited.date_id = scheduled_date_id
LEFT JOIN dim_date AS raised ON raised.date_id = coalesce(order_date_id, reported_date_id)
