SELECT fault_type, min(resolution_time_hours) AS min_resolution_hours
FROM fact_fault_tickets
GROUP BY ALL
