WITH gaps AS (
    SELECT *, reported_at > lag(reported_at) OVER w + INTERVAL 2 HOUR AS after_gap
    FROM (SELECT DISTINCT * FROM ticket_feed)
    WHERE exchange_id IS NOT NULL AND reported_at IS NOT NULL
    WINDOW w AS (PARTITION BY exchange_id ORDER BY reported_at)
), sessions AS (
    SELECT *, count(*) FILTER (WHERE after_gap) OVER w AS session_no
    FROM gaps
    WINDOW w AS (PARTITION BY exchange_id ORDER BY reported_at)
)
SELECT
    exchange_id,
    min(reported_at) AS first_reported_at,
    max(reported_at) AS last_reported_at,
    count(*) AS tickets,
    count(DISTINCT customer_id) AS customers,
    min(ticket_no) AS first_ticket_no
FROM sessions
GROUP BY exchange_id, session_no
HAVING tickets >= 3
