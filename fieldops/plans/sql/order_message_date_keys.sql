SELECT
    message_id,
    strftime(order_date, '%Y%m%d')::BIGINT AS order_date_id,
    strftime(changed_at, '%Y%m%d')::BIGINT AS changed_date_id
FROM order_feed
