SELECT
    visit_id,
    visit_status = 'Completed' AS completed,
    visit_status = 'Missed' AS missed,
    visit_status = 'Rescheduled' AS rescheduled
FROM fact_engineer_visits
