WITH cells AS (
    SELECT
        region,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE status = 'Completed' AND NOT sla_breached) AS kept,
        round((kept / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct
    FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY region, order_type
), regions AS (
    SELECT
        region,
        sum(done) AS done,
        sum(kept) AS kept,
        sum(round(pct * 100)::BIGINT) AS units,
        count(pct) AS rates
    FROM cells
    GROUP BY region
)
SELECT
    region,
    ((2 * units + sign(units) * rates) // (2 * rates))::DOUBLE / 100 AS avg_compliance_pct,
    round((kept / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS pooled_compliance_pct
FROM regions
