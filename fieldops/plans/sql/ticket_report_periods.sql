SELECT
    ticket_no,
    reported_at::DATE AS full_date,
    day(reported_at) AS day,
    month(reported_at) AS month,
    quarter(reported_at) AS quarter,
    year(reported_at) AS year
FROM ticket_feed
