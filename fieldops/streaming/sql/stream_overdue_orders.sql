WITH orders AS (
    SELECT DISTINCT ON (order_id)
        *, (SELECT max(changed_at)::DATE FROM order_feed) - order_date AS age
    FROM order_feed
    ORDER BY changed_at DESC, message_id DESC
)
SELECT
    order_id, engineer_id, order_date, sla_target_days, try(age - sla_target_days) AS days_overdue
FROM orders
WHERE status = 'Pending' AND age > sla_target_days
