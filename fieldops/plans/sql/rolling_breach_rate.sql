WITH daily AS (
    SELECT
        region,
        full_date,
        count(*) FILTER (WHERE status = 'Completed') AS done,
        count(*) FILTER (WHERE sla_breached) AS late
    FROM fact_orders
    JOIN dim_date ON date_id = order_date_id
    LEFT JOIN dim_customers USING (customer_id)
    GROUP BY ALL
), grid AS (
    SELECT region, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
    FROM (SELECT DISTINCT region FROM daily)
)
SELECT
    grid.region,
    grid.full_date,
    coalesce(sum(done), 0)::BIGINT AS completed_orders,
    coalesce(sum(late), 0)::BIGINT AS sla_breaches,
    sla_breaches / nullif(completed_orders, 0) AS breach_rate
FROM grid LEFT JOIN daily ON daily.region IS NOT DISTINCT FROM grid.region
    AND daily.full_date BETWEEN grid.full_date - 27 AND grid.full_date
GROUP BY grid.region, grid.full_date
