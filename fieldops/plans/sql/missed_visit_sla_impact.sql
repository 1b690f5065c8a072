WITH misses AS (
    SELECT order_id, count(DISTINCT visit_id) AS missed
    FROM fact_engineer_visits
    WHERE visit_status = 'Missed'
    GROUP BY ALL
)
SELECT
    order_type,
    if(missed > 1, '2+', coalesce(missed, 0)::VARCHAR) AS missed_band,
    count(*) AS completed_orders,
    count(*) FILTER (WHERE sla_breached) AS sla_breaches,
    sla_breaches / completed_orders AS breach_rate,
    avg(actual_completion_days) AS avg_completion_days
FROM (SELECT DISTINCT * FROM fact_orders) LEFT JOIN misses USING (order_id)
WHERE status = 'Completed'
GROUP BY order_type, missed_band
