WITH links(table_name, column_name, target) AS (
    VALUES
        ('fact_orders', 'customer_id', 'customer'),
        ('fact_orders', 'exchange_id', 'exchange'),
        ('fact_orders', 'engineer_id', 'engineer'),
        ('fact_orders', 'order_date_id', 'date'),
        ('fact_fault_tickets', 'customer_id', 'customer'),
        ('fact_fault_tickets', 'exchange_id', 'exchange'),
        ('fact_fault_tickets', 'engineer_id', 'engineer'),
        ('fact_fault_tickets', 'reported_date_id', 'date'),
        ('fact_fault_tickets', 'resolved_date_id', 'date'),
        ('fact_engineer_visits', 'order_id', 'order'),
        ('fact_engineer_visits', 'ticket_id', 'ticket'),
        ('fact_engineer_visits', 'engineer_id', 'engineer'),
        ('fact_engineer_visits', 'scheduled_date_id', 'date')
), known(target, id) AS (
    SELECT 'customer', customer_id FROM dim_customers
    UNION SELECT 'exchange', exchange_id FROM dim_exchanges
    UNION SELECT 'engineer', engineer_id FROM dim_engineers
    UNION SELECT 'date', date_id::VARCHAR FROM dim_date
    UNION SELECT 'order', order_id FROM fact_orders
    UNION SELECT 'ticket', ticket_id FROM fact_fault_tickets
), facts AS (
    SELECT 'fact_orders' AS table_name, COLUMNS(*)::VARCHAR FROM fact_orders
    UNION ALL BY NAME
    SELECT 'fact_fault_tickets' AS table_name, COLUMNS(*)::VARCHAR FROM fact_fault_tickets
    UNION ALL BY NAME
    SELECT 'fact_engineer_visits' AS table_name, COLUMNS(*)::VARCHAR FROM fact_engineer_visits
), cells AS (
    SELECT *, 1 AS one
    FROM facts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT
    table_name,
    column_name,
    count(one) AS total_rows,
    count(one) - count(cell) AS null_rows,
    count(cell) FILTER (WHERE id IS NULL) AS orphan_rows,
    count(DISTINCT cell) FILTER (WHERE id IS NULL) AS orphan_keys
FROM links
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN known ON known.target = links.target AND id = cell
GROUP BY ALL
