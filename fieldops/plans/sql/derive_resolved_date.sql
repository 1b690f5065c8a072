SELECT
    ticket_id,
    reported_date_id,
    resolution_time_hours,
    strftime(
        try_strptime(printf('%08d', reported_date_id), '%Y%m%d')
            + to_minutes(round(resolution_time_hours * 60)::BIGINT),
        '%Y%m%d'
    )::BIGINT AS resolved_date_id
FROM fact_fault_tickets
