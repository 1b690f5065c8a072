SELECT
    ticket_id,
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY ticket_id[4:]::BIGINT) AS occurrence_number
FROM (SELECT DISTINCT * FROM fact_fault_tickets)
WHERE customer_id IS NOT NULL
