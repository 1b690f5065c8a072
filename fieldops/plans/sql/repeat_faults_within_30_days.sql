SELECT
    ticket_id,
    customer_id,
    fault_type,
    lag(ticket_id) OVER w AS previous_ticket_id,
    lag(engineer_id) OVER w AS previous_engineer_id,
    full_date - lag(full_date) OVER w AS gap_days
FROM (SELECT DISTINCT * FROM fact_fault_tickets) JOIN dim_date ON date_id = reported_date_id
WHERE customer_id IS NOT NULL AND fault_type IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, fault_type ORDER BY full_date, ticket_id[4:]::BIGINT)
QUALIFY gap_days <= 30
