WITH counts AS (
    SELECT
        engineer_name,
        region,
        team,
        count(*) AS visits,
        count(*) FILTER (WHERE visit_status = 'Completed') AS done
    FROM fact_engineer_visits LEFT JOIN dim_engineers USING (engineer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (visits, done),
    round((done / nullif(visits, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS completion_rate_pct
FROM counts
