SELECT
    grouping(region, order_type, year) AS rolled_up,
    region,
    order_type,
    year,
    count(*) AS total_orders,
    count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
    count(*) FILTER (WHERE sla_breached) AS sla_breaches,
    count(DISTINCT customer_id) AS customers,
    round((sla_breaches / nullif(completed_orders, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS sla_breach_pct
FROM fact_orders
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_date ON date_id = order_date_id
GROUP BY CUBE (region, order_type, year)
HAVING count(*) > 0
