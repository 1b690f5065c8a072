SELECT
    e.region AS engineer_region,
    x.region AS job_region,
    e.region <> x.region AS out_of_region,
    count(*) AS total_visits,
    count(*) FILTER (WHERE visit_status = 'Missed') AS missed_visits,
    avg(travel_time_minutes) AS avg_travel_minutes
FROM (SELECT DISTINCT * FROM fact_engineer_visits) AS v
LEFT JOIN (SELECT DISTINCT * FROM fact_orders) AS o ON o.order_id = v.order_id
LEFT JOIN (SELECT DISTINCT * FROM fact_fault_tickets) AS t ON t.ticket_id = v.ticket_id
LEFT JOIN dim_exchanges AS x ON x.exchange_id = if(v.order_id IS NULL, t.exchange_id, o.exchange_id)
LEFT JOIN dim_engineers AS e ON e.engineer_id = v.engineer_id
GROUP BY ALL
