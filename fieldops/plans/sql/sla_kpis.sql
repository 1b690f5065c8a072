WITH cells AS (
    SELECT
        count(*) AS placed,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE sla_breached) AS late,
        round((late / nullif(done, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct
    FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY region, order_type
), totals AS (
    SELECT
        coalesce(sum(placed), 0)::BIGINT AS total_orders,
        coalesce(sum(late), 0)::BIGINT AS sla_breaches,
        sum(done) AS completed,
        sum(round(pct * 100)::BIGINT) AS units,
        count(pct) AS rates
    FROM cells
)
SELECT
    total_orders,
    sla_breaches,
    ((2 * units + sign(units) * rates) // (2 * rates))::DOUBLE / 100 AS avg_breach_pct,
    round((sla_breaches / nullif(completed, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS pooled_breach_pct
FROM totals
