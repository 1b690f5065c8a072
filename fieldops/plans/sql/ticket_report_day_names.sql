SELECT ticket_no, monthname(reported_at) AS month_name, dayname(reported_at) AS day_of_week
FROM ticket_feed
