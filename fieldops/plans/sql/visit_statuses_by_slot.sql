SELECT
    appointment_slot,
    count(*) FILTER (WHERE visit_status = 'Completed') AS completed,
    count(*) FILTER (WHERE visit_status = 'Missed') AS missed,
    count(*) FILTER (WHERE visit_status = 'Rescheduled') AS rescheduled,
    count(*) FILTER (WHERE visit_status = 'Cancelled') AS cancelled
FROM fact_engineer_visits
GROUP BY ALL
