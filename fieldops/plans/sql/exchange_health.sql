WITH tickets AS (
    SELECT DISTINCT * FROM fact_fault_tickets
), work AS (
    SELECT * FROM tickets UNION ALL BY NAME SELECT DISTINCT * FROM fact_orders
), commonest AS (
    SELECT DISTINCT ON (exchange_id) exchange_id, fault_type AS top_fault_type
    FROM (SELECT exchange_id, fault_type, count(*) AS n FROM tickets GROUP BY ALL)
    WHERE fault_type IS NOT NULL
    ORDER BY n DESC, fault_type
)
SELECT
    exchange_id,
    count(DISTINCT customer_id) AS customers_served,
    count(ticket_id) AS total_faults,
    count(*) FILTER (WHERE repeat_fault) AS repeat_faults,
    count(*) FILTER (WHERE sla_breached) AS sla_breaches,
    total_faults / nullif(customers_served, 0) AS faults_per_customer,
    avg(resolution_time_hours) AS avg_resolution_hours,
    top_fault_type
FROM dim_exchanges LEFT JOIN work USING (exchange_id) LEFT JOIN commonest USING (exchange_id)
GROUP BY exchange_id, top_fault_type
