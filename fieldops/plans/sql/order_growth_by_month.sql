WITH counts AS (
    SELECT exchange_id, year, month, count(*) AS orders
    FROM fact_orders JOIN dim_date ON date_id = order_date_id
    GROUP BY ALL
), grid AS (
    SELECT
        exchange_id,
        unnest((SELECT list(DISTINCT {year: year, month: month}) FROM dim_date), recursive := true)
    FROM dim_exchanges
), filled AS (
    SELECT exchange_id, year, month, coalesce(orders, 0) AS n
    FROM grid LEFT JOIN counts USING (exchange_id, year, month)
)
SELECT
    exchange_id,
    year,
    month,
    n AS monthly_orders,
    (n - lag(n) OVER w) / nullif(lag(n) OVER w, 0) AS month_growth,
    (n - lag(n, 12) OVER w) / nullif(lag(n, 12) OVER w, 0) AS year_growth
FROM filled
WINDOW w AS (PARTITION BY exchange_id ORDER BY year, month)
