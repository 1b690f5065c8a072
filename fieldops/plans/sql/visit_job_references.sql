SELECT
    visit_id,
    CASE WHEN ticket_id IS NULL THEN order_id WHEN order_id IS NULL THEN ticket_id END AS job_id
FROM fact_engineer_visits
