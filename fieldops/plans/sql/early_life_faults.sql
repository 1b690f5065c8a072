WITH connections AS (
    SELECT DISTINCT order_id, customer_id, full_date + actual_completion_days::INT AS completed_date
    FROM fact_orders JOIN dim_date ON date_id = order_date_id
    WHERE order_type = 'New Connection' AND status = 'Completed' AND customer_id IS NOT NULL
        AND actual_completion_days BETWEEN 0 AND 3650
), faults AS (
    SELECT customer_id AS caller, full_date AS reported, count(DISTINCT ticket_id) AS n
    FROM fact_fault_tickets JOIN dim_date ON date_id = reported_date_id
    GROUP BY ALL
)
SELECT
    order_id,
    customer_id,
    completed_date,
    coalesce(sum(n), 0)::BIGINT AS early_faults,
    min(reported - completed_date) AS days_to_first_fault
FROM connections LEFT JOIN faults ON caller = customer_id
    AND reported BETWEEN completed_date AND completed_date + 28
GROUP BY ALL
