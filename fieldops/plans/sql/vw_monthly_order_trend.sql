WITH months AS (
    SELECT year, month, month_name, order_type, count(order_id) AS monthly_orders
    FROM fact_orders LEFT JOIN dim_date ON date_id = order_date_id
    GROUP BY ALL
)
SELECT *, (sum(monthly_orders) OVER so_far)::BIGINT AS running_total
FROM months
WINDOW so_far AS (PARTITION BY order_type ORDER BY year NULLS FIRST, month NULLS FIRST)
