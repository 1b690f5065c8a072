WITH work AS (
    SELECT * FROM fact_fault_tickets
    UNION ALL BY NAME
    SELECT visit_id, engineer_id, visit_status FROM fact_engineer_visits
), counts AS (
    SELECT
        engineer_name,
        region,
        team,
        count(ticket_id) AS total_tickets,
        sum(round(resolution_time_hours * 10)::BIGINT) AS tenths,
        count(resolution_time_hours) AS timed,
        count(*) FILTER (WHERE repeat_fault) AS repeats,
        count(visit_id) AS total_visits,
        count(*) FILTER (WHERE visit_status = 'Completed') AS done
    FROM work LEFT JOIN dim_engineers USING (engineer_id)
    GROUP BY ALL
)
SELECT
    engineer_name,
    region,
    team,
    total_tickets,
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_resolution_hours,
    repeats AS repeat_faults_handled,
    total_visits,
    round((done / nullif(total_visits, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS completion_rate_pct
FROM counts
