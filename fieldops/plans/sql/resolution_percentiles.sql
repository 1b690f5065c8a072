WITH sorted AS (
    SELECT
        team,
        fault_type,
        count(*) AS n,
        list(resolution_time_hours ORDER BY resolution_time_hours) AS hours
    FROM (SELECT DISTINCT * FROM fact_fault_tickets) LEFT JOIN dim_engineers USING (engineer_id)
    WHERE resolution_time_hours IS NOT NULL
    GROUP BY ALL
)
SELECT
    team,
    fault_type,
    n AS resolved_tickets,
    hours[(50 * n + 99) // 100] AS p50_hours,
    hours[(90 * n + 99) // 100] AS p90_hours,
    hours[(99 * n + 99) // 100] AS p99_hours,
    hours[n] AS max_hours
FROM sorted
