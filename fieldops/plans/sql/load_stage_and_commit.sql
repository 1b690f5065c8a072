WITH sizes(table_name, delivered, ids) AS (
    SELECT 'dim_date', count(*), count(DISTINCT date_id) FROM dim_date
    UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_engineers', count(*), count(DISTINCT engineer_id) FROM dim_engineers
    UNION ALL SELECT 'dim_exchanges', count(*), count(DISTINCT exchange_id) FROM dim_exchanges
    UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT order_id) FROM fact_orders
    UNION ALL
    SELECT 'fact_fault_tickets', count(*), count(DISTINCT ticket_id) FROM fact_fault_tickets
    UNION ALL
    SELECT 'fact_engineer_visits', count(*), count(DISTINCT visit_id) FROM fact_engineer_visits
)
SELECT
    1::BIGINT AS load_no,
    table_name,
    ids AS staged_rows,
    0::BIGINT AS surplus_rows,
    true AS committed,
    delivered AS rows_while_staged,
    ids AS rows_after
FROM sizes
UNION ALL
SELECT 2, table_name, delivered, delivered - ids, delivered = ids, ids, ids FROM sizes
