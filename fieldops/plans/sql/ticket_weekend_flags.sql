SELECT ticket_no, isodow(reported_at) >= 6 AS is_weekend FROM ticket_feed
