SELECT
    ticket_id,
    round(resolution_time_hours) AS hours,
    round(round(resolution_time_hours * 100) / 24) / 100 AS days
FROM fact_fault_tickets
