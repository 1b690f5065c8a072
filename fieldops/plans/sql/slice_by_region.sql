WITH counts AS (
    SELECT
        CASE grouping(region, order_type)
            WHEN 1 THEN 'region' WHEN 2 THEN 'order_type' ELSE 'cards'
        END AS visual,
        coalesce(region, order_type) AS label,
        count(*) AS total_orders,
        count(*) FILTER (WHERE sla_breached) AS sla_breaches,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE status = 'Completed' AND NOT sla_breached) AS kept
    FROM fact_orders JOIN dim_customers USING (customer_id)
    WHERE region IN ('London', 'North East', 'Wales')
    GROUP BY GROUPING SETS ((), (region), (order_type))
)
SELECT
    * EXCLUDE (done, kept),
    round((sla_breaches / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS pooled_breach_pct,
    round((kept / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS pooled_compliance_pct
FROM counts
