WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id ORDER BY changed_at, message_id) AS place,
        row_number() OVER (PARTITION BY order_id, status ORDER BY changed_at, message_id) AS alike
    FROM (SELECT DISTINCT * FROM order_feed)
), spells AS (
    SELECT order_id, status, min(place) AS start, count(*) AS messages, min(changed_at) AS since
    FROM runs
    GROUP BY order_id, status, place - alike
)
SELECT
    order_id,
    row_number() OVER w AS spell_no,
    status,
    messages,
    since AS valid_from,
    lead(since) OVER w AS valid_to,
    lead(since) OVER w IS NULL AS is_current
FROM spells
WINDOW w AS (PARTITION BY order_id ORDER BY start)
