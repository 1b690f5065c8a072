WITH stored AS (
    SELECT customer_id, count(DISTINCT ticket_id) AS faults FROM fact_fault_tickets GROUP BY ALL
), numbered AS (
    SELECT
        *,
        coalesce(faults, 0) + row_number() OVER (PARTITION BY customer_id ORDER BY ticket_no) AS nth
    FROM (SELECT DISTINCT * FROM ticket_feed) LEFT JOIN stored USING (customer_id)
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    coalesce(faults, 0) AS stored_faults,
    count(*) AS new_faults,
    count(*) FILTER (WHERE seen_before AND nth > 1) AS new_repeats,
    max(ticket_no) AS last_ticket_no,
    last(fault_type ORDER BY ticket_no) AS last_fault_type
FROM numbered
GROUP BY ALL
