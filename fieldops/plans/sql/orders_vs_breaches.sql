SELECT
    order_type,
    count(*) AS total_orders,
    count(*) FILTER (WHERE sla_breached) AS sla_breaches,
    round((sla_breaches / nullif(total_orders, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS breach_pct_of_all
FROM fact_orders
GROUP BY order_type
