SELECT
    visit_status,
    count(*) AS stored_rows,
    count(DISTINCT visit_id) AS visits,
    try_cast(sum(travel_time_minutes) AS BIGINT) AS travel_minutes
FROM (SELECT DISTINCT * FROM fact_engineer_visits)
GROUP BY ALL
