WITH counts AS (
    SELECT
        region,
        order_type,
        count(order_id) AS total_orders,
        count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
        count(*) FILTER (WHERE sla_breached) AS sla_breached_count,
        count(*) FILTER (WHERE status = 'Completed' AND NOT sla_breached) AS kept
    FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (kept),
    round(
        (sla_breached_count / nullif(completed_orders, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    )::DOUBLE AS sla_breach_pct,
    round((kept / nullif(completed_orders, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS sla_compliance_pct
FROM counts
