WITH orders AS (
    SELECT DISTINCT order_id, customer_id, sla_breached FROM fact_orders
), tickets AS (
    SELECT DISTINCT ticket_id, customer_id, repeat_fault, full_date
    FROM fact_fault_tickets LEFT JOIN dim_date ON date_id = reported_date_id
), visits AS (
    SELECT DISTINCT
        visit_id,
        visit_status,
        if(order_id IS NULL, tickets.customer_id, orders.customer_id) AS customer_id
    FROM fact_engineer_visits LEFT JOIN orders USING (order_id) LEFT JOIN tickets USING (ticket_id)
), activity AS (
    FROM orders UNION ALL BY NAME FROM tickets UNION ALL BY NAME FROM visits
)
SELECT
    customer_id,
    count(order_id) AS total_orders,
    count(*) FILTER (WHERE sla_breached) AS sla_breaches,
    count(ticket_id) AS total_faults,
    count(*) FILTER (WHERE repeat_fault) AS repeat_faults,
    count(visit_id) AS total_visits,
    count(*) FILTER (WHERE visit_status = 'Missed') AS missed_visits,
    max(full_date) AS last_fault_date
FROM dim_customers LEFT JOIN activity USING (customer_id)
GROUP BY ALL
