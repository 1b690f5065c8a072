WITH counts AS (
    SELECT
        sla_target_days,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE sla_breached) AS late
    FROM fact_orders
    GROUP BY ALL
)
SELECT
    sla_target_days,
    round((late / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS sla_breach_pct
FROM counts
