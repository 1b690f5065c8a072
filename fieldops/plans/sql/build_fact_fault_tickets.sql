SELECT
    printf('TCK%06d', ticket_no) AS ticket_id,
    customer_id,
    exchange_id,
    engineer_id,
    strftime(reported_at, '%Y%m%d')::BIGINT AS reported_date_id,
    strftime(
        reported_at::DATE + to_minutes(round(resolution_time_hours * 60)::BIGINT), '%Y%m%d'
    )::BIGINT AS resolved_date_id,
    fault_type,
    resolution_time_hours,
    seen_before IS TRUE
        AND customer_id IS NOT NULL
        AND row_number() OVER (PARTITION BY customer_id ORDER BY ticket_no) > 1 AS repeat_fault
FROM (SELECT DISTINCT * FROM ticket_feed)
