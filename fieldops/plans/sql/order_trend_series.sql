WITH months AS (
    SELECT strftime(full_date, '%Y-%m') AS year_month, order_type, count(*) AS monthly_orders
    FROM fact_orders LEFT JOIN dim_date ON date_id = order_date_id
    GROUP BY ALL
)
SELECT *, (sum(monthly_orders) OVER so_far)::BIGINT AS running_total
FROM months
WINDOW so_far AS (PARTITION BY order_type ORDER BY year_month NULLS FIRST)
QUALIFY year_month BETWEEN '2024-01' AND '2025-12'
