SELECT 'sla_flag' AS rule, order_id AS record_id
FROM fact_orders
WHERE sla_breached
    IS DISTINCT FROM if(status = 'Completed', actual_completion_days > sla_target_days, false)
UNION
SELECT 'days_unfinished', order_id
FROM fact_orders
WHERE actual_completion_days IS NOT NULL AND status IS DISTINCT FROM 'Completed'
UNION
SELECT 'resolved_date', ticket_id
FROM fact_fault_tickets JOIN dim_date ON date_id = reported_date_id
WHERE resolution_time_hours IS NOT NULL AND resolved_date_id IS DISTINCT FROM
    strftime(full_date + to_minutes(round(resolution_time_hours * 60)::BIGINT), '%Y%m%d')::BIGINT
UNION
SELECT 'first_ticket_repeat', ticket_id
FROM (SELECT DISTINCT ON (customer_id) * FROM fact_fault_tickets ORDER BY ticket_id[4:]::BIGINT)
WHERE customer_id IS NOT NULL AND repeat_fault
UNION
SELECT 'visit_parent', visit_id
FROM fact_engineer_visits
WHERE (order_id IS NULL) = (ticket_id IS NULL)
