WITH completions AS (
    SELECT DISTINCT ON (customer_id, completed)
        customer_id, full_date + actual_completion_days::INT AS completed, order_id, order_type
    FROM fact_orders JOIN dim_date ON date_id = order_date_id
    WHERE status = 'Completed' AND actual_completion_days BETWEEN 0 AND 3650
    ORDER BY order_id[4:]::BIGINT DESC
), tickets AS (
    SELECT DISTINCT ticket_id, customer_id AS caller, full_date AS reported
    FROM fact_fault_tickets LEFT JOIN dim_date ON date_id = reported_date_id
)
SELECT ticket_id, order_id, order_type, reported - completed AS days_since_order
FROM tickets ASOF LEFT JOIN completions ON caller = customer_id AND reported >= completed
