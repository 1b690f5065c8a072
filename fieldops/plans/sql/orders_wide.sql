SELECT
    order_id,
    order_type,
    status,
    sla_target_days,
    actual_completion_days,
    sla_breached,
    dim_customers.region AS customer_region,
    customer_type,
    engineer_name,
    dim_engineers.region AS engineer_region,
    team,
    exchange_name,
    dim_exchanges.region AS exchange_region,
    full_date,
    year,
    month
FROM (SELECT DISTINCT * FROM fact_orders)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_engineers USING (engineer_id)
LEFT JOIN dim_exchanges USING (exchange_id)
LEFT JOIN dim_date ON date_id = order_date_id
