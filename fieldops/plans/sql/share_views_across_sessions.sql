WITH facts(fact, id, flagged) AS (
    SELECT 'orders', order_id, sla_breached FROM fact_orders
    UNION ALL SELECT 'tickets', ticket_id, repeat_fault FROM fact_fault_tickets
    UNION ALL SELECT 'visits', visit_id, visit_status = 'Missed' FROM fact_engineer_visits
), readings AS (
    SELECT 1 AS reading_no, * FROM facts UNION ALL SELECT DISTINCT 2, * FROM facts
), views(view_name, fact) AS (
    VALUES
        ('vw_sla_compliance', 'orders'),
        ('vw_engineer_fault_performance', 'tickets'),
        ('vw_monthly_order_trend', 'orders'),
        ('vw_engineer_visit_performance', 'visits'),
        ('vw_repeat_fault_rate', 'tickets')
)
SELECT
    reading_no,
    view_name,
    count(id) AS fact_rows,
    if(view_name = 'vw_monthly_order_trend', NULL, count(*) FILTER (flagged)) AS flagged_rows
FROM (SELECT unnest(range(1, 3)) AS reading_no, * FROM views)
LEFT JOIN readings USING (reading_no, fact)
GROUP BY reading_no, view_name
