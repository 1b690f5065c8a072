WITH windows AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, reported_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM (SELECT DISTINCT * FROM ticket_feed)
    WHERE exchange_id IS NOT NULL AND reported_at IS NOT NULL
)
SELECT
    exchange_id,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    region,
    count(*) AS tickets,
    count(DISTINCT customer_id) AS customers
FROM windows LEFT JOIN dim_exchanges USING (exchange_id)
GROUP BY ALL
HAVING customers >= 3
