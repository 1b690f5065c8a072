WITH aged AS (
    SELECT region, sla_target_days, (SELECT max(full_date) FROM dim_date) - full_date AS age
    FROM (SELECT DISTINCT * FROM fact_orders)
    LEFT JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_date ON date_id = order_date_id
    WHERE status = 'Pending'
)
SELECT
    region,
    CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age > 90 THEN '91+'
        WHEN age > 30 THEN '31-90'
        WHEN age > 7 THEN '8-30'
        ELSE '0-7'
    END AS age_band,
    count(*) AS pending_orders,
    count(*) FILTER (WHERE age > sla_target_days) AS overdue_orders,
    max(age) AS oldest_days
FROM aged
GROUP BY ALL
