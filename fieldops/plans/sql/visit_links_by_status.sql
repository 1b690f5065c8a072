SELECT
    visit_status,
    count(visit_id) AS total_visits,
    count(order_id) AS with_order,
    count(ticket_id) AS with_ticket,
    count(visit_outcome) AS with_outcome
FROM fact_engineer_visits
GROUP BY ALL
