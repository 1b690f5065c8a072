SELECT fact_orders.*, region AS customer_region
FROM fact_orders LEFT JOIN dim_customers USING (customer_id)
