SELECT ticket_no, printf('TCK%06d', ticket_no) AS ticket_id FROM ticket_feed
