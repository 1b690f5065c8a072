SELECT fact_fault_tickets.*, region AS customer_region, customer_type
FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
