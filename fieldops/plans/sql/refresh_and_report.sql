WITH orders AS (
    SELECT
        region,
        order_type,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE sla_breached) AS late,
        count(*) FILTER (WHERE status = 'Completed' AND NOT sla_breached) AS kept
    FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY ALL
), regions AS (
    SELECT
        region,
        round((sum(late) / nullif(sum(done), 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            AS pct
    FROM orders
    WHERE region IN (
        'London', 'South East', 'South West', 'Midlands', 'North West', 'North East', 'Scotland',
        'Wales'
    )
    GROUP BY ALL
), order_types AS (
    SELECT
        order_type,
        round((sum(kept) / nullif(sum(done), 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            AS pct
    FROM orders
    WHERE order_type IN ('New Connection', 'Repair', 'Upgrade')
    GROUP BY ALL
), overall AS (
    SELECT
        round((sum(late) / nullif(sum(done), 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            AS pct
    FROM orders
), tickets AS (
    SELECT
        count(*) AS faults,
        count(*) FILTER (WHERE customer_type = 'Residential') AS at_home,
        sum(round(resolution_time_hours * 10)::BIGINT) AS tenths,
        count(resolution_time_hours) AS timed
    FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
)
SELECT
    (SELECT first(region ORDER BY pct DESC, region) FROM regions WHERE pct IS NOT NULL)
        AS worst_region,
    round((at_home / nullif(faults, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS residential_fault_pct,
    (SELECT first(order_type ORDER BY pct DESC, order_type) FROM order_types WHERE pct IS NOT NULL)
        AS best_order_type,
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_resolution_hours,
    (SELECT pct FROM overall) AS sla_breach_pct
FROM tickets
