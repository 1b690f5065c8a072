SELECT fault_type, max(resolution_time_hours) AS max_resolution_hours
FROM fact_fault_tickets
GROUP BY ALL
