SELECT fact_engineer_visits.*, engineer_name, region AS engineer_region, team
FROM fact_engineer_visits LEFT JOIN dim_engineers USING (engineer_id)
