WITH counts AS (
    SELECT
        engineer_name,
        region,
        team,
        count(visit_id) AS total_visits,
        count(*) FILTER (WHERE visit_status = 'Completed') AS completed_visits,
        count(*) FILTER (WHERE visit_status = 'Missed') AS missed_visits,
        count(*) FILTER (WHERE visit_status = 'Rescheduled') AS rescheduled_visits,
        sum(travel_time_minutes) * 10 AS tenths,
        count(travel_time_minutes) AS timed
    FROM fact_engineer_visits LEFT JOIN dim_engineers USING (engineer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (tenths, timed),
    round((completed_visits / nullif(total_visits, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS completion_rate_pct,
    ((2 * tenths + sign(tenths) * timed) // (2 * timed))::DOUBLE / 10 AS avg_travel_minutes
FROM counts
