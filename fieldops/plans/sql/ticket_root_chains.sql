WITH RECURSIVE tickets AS (
    SELECT DISTINCT ticket_no, parent_ticket_no AS parent FROM ticket_feed
), chains(ticket_no, root_ticket_no, depth) AS (
    SELECT ticket_no, ticket_no, 0::BIGINT
    FROM tickets
    WHERE parent IS NULL OR parent = ticket_no OR parent NOT IN (SELECT ticket_no FROM tickets)
    UNION ALL
    SELECT tickets.ticket_no, root_ticket_no, depth + 1
    FROM chains JOIN tickets ON parent = chains.ticket_no AND parent <> tickets.ticket_no
), families AS (
    SELECT *, count(*) OVER (PARTITION BY root_ticket_no) AS family_size FROM chains
)
SELECT ticket_no, root_ticket_no, depth, family_size, root_ticket_no IS NULL AS in_loop
FROM tickets LEFT JOIN families USING (ticket_no)
