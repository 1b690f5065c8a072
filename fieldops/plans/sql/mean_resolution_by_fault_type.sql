WITH totals AS (
    SELECT
        fault_type,
        sum(round(resolution_time_hours * 10)::BIGINT) AS tenths,
        count(resolution_time_hours) AS timed
    FROM fact_fault_tickets
    GROUP BY ALL
)
SELECT
    fault_type,
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_resolution_hours
FROM totals
