SELECT 'vw_sla_compliance' AS view_name, count(DISTINCT (region, order_type)) AS stored_rows
FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
UNION ALL
SELECT 'vw_engineer_fault_performance', count(DISTINCT (engineer_name, region, team))
FROM fact_fault_tickets LEFT JOIN dim_engineers USING (engineer_id)
UNION ALL
SELECT 'vw_monthly_order_trend', count(DISTINCT (year, month, order_type))
FROM fact_orders LEFT JOIN dim_date ON date_id = order_date_id
UNION ALL
SELECT 'vw_engineer_visit_performance', count(DISTINCT (engineer_name, region, team))
FROM fact_engineer_visits LEFT JOIN dim_engineers USING (engineer_id)
UNION ALL
SELECT 'vw_repeat_fault_rate', count(DISTINCT (region, customer_type))
FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
