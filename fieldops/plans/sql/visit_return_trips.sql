SELECT visit_id, both_ways // 60 AS hours, both_ways % 60 AS minutes
FROM (SELECT visit_id, try(travel_time_minutes * 2) AS both_ways FROM fact_engineer_visits)
