WITH first_visits AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, ticket_id) AS visits
    FROM (SELECT DISTINCT * FROM fact_engineer_visits)
    WHERE (order_id IS NULL) <> (ticket_id IS NULL)
        AND scheduled_date_id IN (SELECT date_id FROM dim_date)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, ticket_id ORDER BY scheduled_date_id, visit_id[4:]::BIGINT
    )
)
SELECT
    engineer_id,
    count(*) AS jobs,
    count(*) FILTER (WHERE visit_status = 'Completed' AND visit_outcome = 'Fixed')
        AS fixed_first_time,
    fixed_first_time / jobs AS fix_rate,
    avg(visits) AS visits_per_job
FROM first_visits
GROUP BY engineer_id
