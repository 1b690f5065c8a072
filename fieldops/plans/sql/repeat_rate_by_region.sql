WITH cells AS (
    SELECT
        region,
        count(*) AS faults,
        count(*) FILTER (WHERE repeat_fault) AS repeats,
        round((repeats / nullif(faults, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct
    FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
    GROUP BY region, customer_type
), regions AS (
    SELECT
        region,
        sum(faults) AS faults,
        sum(repeats) AS repeats,
        sum(round(pct * 100)::BIGINT) AS units,
        count(pct) AS rates
    FROM cells
    GROUP BY region
)
SELECT
    region,
    ((2 * units + sign(units) * rates) // (2 * rates))::DOUBLE / 100 AS avg_repeat_pct,
    round((repeats / nullif(faults, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS pooled_repeat_pct
FROM regions
