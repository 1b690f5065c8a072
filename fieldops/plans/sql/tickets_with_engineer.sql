SELECT fact_fault_tickets.*, engineer_name, region AS engineer_region, team
FROM fact_fault_tickets LEFT JOIN dim_engineers USING (engineer_id)
