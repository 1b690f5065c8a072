WITH counts AS (
    SELECT
        region,
        customer_type,
        count(ticket_id) AS total_faults,
        count(*) FILTER (WHERE repeat_fault) AS repeat_faults,
        sum(round(resolution_time_hours * 10)::BIGINT) AS tenths,
        count(resolution_time_hours) AS timed
    FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (tenths, timed),
    round((repeat_faults / nullif(total_faults, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS repeat_fault_rate_pct,
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_resolution_hours
FROM counts
