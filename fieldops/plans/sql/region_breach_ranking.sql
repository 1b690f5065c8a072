WITH counts AS (
    SELECT
        region,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE sla_breached) AS late,
        round((late / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            AS pooled_breach_pct
    FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY region
)
SELECT region, pooled_breach_pct, rank() OVER (ORDER BY pooled_breach_pct DESC NULLS LAST) AS rank
FROM counts
