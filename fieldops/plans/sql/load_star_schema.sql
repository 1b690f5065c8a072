SELECT 'dim_date' AS table_name, 1::BIGINT AS load_order, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customers', 2, count(*) FROM dim_customers
UNION ALL SELECT 'dim_engineers', 3, count(*) FROM dim_engineers
UNION ALL SELECT 'dim_exchanges', 4, count(*) FROM dim_exchanges
UNION ALL SELECT 'fact_orders', 5, count(*) FROM fact_orders
UNION ALL SELECT 'fact_fault_tickets', 6, count(*) FROM fact_fault_tickets
UNION ALL SELECT 'fact_engineer_visits', 7, count(*) FROM fact_engineer_visits
