WITH totals AS (
    SELECT
        sum(round(resolution_time_hours * 10)::BIGINT) AS tenths,
        count(resolution_time_hours) AS timed
    FROM fact_fault_tickets
)
SELECT
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_resolution_hours
FROM totals
