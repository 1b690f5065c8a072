WITH judged AS (
    SELECT *, avg(sla_breached::INT) OVER (PARTITION BY order_type, sla_target_days) AS p
    FROM (SELECT DISTINCT * FROM fact_orders) LEFT JOIN dim_customers USING (customer_id)
    WHERE status = 'Completed' AND sla_breached IS NOT NULL
), by_unit(unit_kind, unit, sla_breached, p) AS (
    SELECT 'region', region, sla_breached, p FROM judged
    UNION ALL SELECT 'engineer', engineer_id, sla_breached, p FROM judged
    UNION ALL SELECT 'exchange', exchange_id, sla_breached, p FROM judged
)
SELECT
    unit_kind,
    unit,
    count(*) AS judged_orders,
    count(*) FILTER (sla_breached) AS sla_breaches,
    sum(p) AS expected_breaches,
    sqrt(sum(p * (1 - p))) AS breach_stddev,
    sla_breaches / nullif(expected_breaches, 0) AS breach_ratio,
    CASE
        WHEN round(sla_breaches - expected_breaches - 3 * breach_stddev, 9) > 0 THEN 'worse'
        WHEN round(expected_breaches - sla_breaches - 3 * breach_stddev, 9) > 0 THEN 'better'
        ELSE 'as expected'
    END AS verdict
FROM by_unit
GROUP BY unit_kind, unit
