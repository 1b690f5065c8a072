WITH loaded AS (
    SELECT DISTINCT order_id, order_date_id // 100 AS month_id, order_type FROM fact_orders
), changed AS (
    SELECT DISTINCT ON (order_id) order_id, strftime(order_date, '%Y%m')::BIGINT, order_type
    FROM order_feed
    ORDER BY changed_at DESC, message_id DESC
), states AS (
    SELECT *, 'before' AS state FROM loaded
    UNION ALL SELECT *, 'after' FROM loaded ANTI JOIN changed USING (order_id)
    UNION ALL SELECT *, 'after' FROM changed
), counts AS (
    SELECT
        month_id,
        order_type,
        count(*) FILTER (WHERE state = 'before') AS orders_before,
        count(*) FILTER (WHERE state = 'after') AS orders_after
    FROM states
    GROUP BY ALL
)
SELECT *, (sum(orders_after) OVER so_far)::BIGINT AS running_total
FROM counts
WINDOW so_far AS (PARTITION BY order_type ORDER BY month_id NULLS FIRST)
