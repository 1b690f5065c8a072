SELECT customer_type, count(*) AS total_faults
FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
GROUP BY ALL
