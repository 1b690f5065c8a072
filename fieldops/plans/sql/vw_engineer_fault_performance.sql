WITH counts AS (
    SELECT
        engineer_name,
        region,
        team,
        count(ticket_id) AS total_tickets,
        sum(round(resolution_time_hours * 10)::BIGINT) AS tenths,
        count(resolution_time_hours) AS timed,
        min(resolution_time_hours) AS shortest,
        max(resolution_time_hours) AS longest,
        count(*) FILTER (WHERE repeat_fault) AS repeats
    FROM fact_fault_tickets LEFT JOIN dim_engineers USING (engineer_id)
    GROUP BY ALL
)
SELECT
    engineer_name,
    region,
    team,
    total_tickets,
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_resolution_hours,
    shortest AS min_resolution_hours,
    longest AS max_resolution_hours,
    repeats AS repeat_faults_handled
FROM counts
