WITH counts AS (
    SELECT
        order_type,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE status = 'Completed' AND NOT sla_breached) AS kept,
        round((kept / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct
    FROM fact_orders
    GROUP BY order_type
)
SELECT order_type, pct AS pooled_compliance_pct, rank() OVER (ORDER BY pct DESC NULLS LAST) AS rank
FROM counts
