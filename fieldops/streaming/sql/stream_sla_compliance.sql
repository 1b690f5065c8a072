WITH orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_feed ORDER BY changed_at DESC, message_id DESC
), counts AS (
    SELECT
        region,
        order_type,
        count(*) AS total_orders,
        count(*) FILTER (WHERE status = 'Completed') AS completed_orders,
        count(*) FILTER (WHERE status = 'Completed' AND elapsed_days > sla_target_days)
            AS sla_breached_count,
        count(*) FILTER (WHERE status = 'Completed' AND elapsed_days <= sla_target_days) AS kept
    FROM orders LEFT JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (kept),
    round(
        (sla_breached_count / nullif(completed_orders, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    )::DOUBLE AS sla_breach_pct,
    round((kept / nullif(completed_orders, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS sla_compliance_pct
FROM counts
