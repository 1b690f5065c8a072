WITH standards(column_name, standard) AS (
    VALUES
        ('region', [
            'London', 'South East', 'South West', 'Midlands', 'North West', 'North East',
            'Scotland', 'Wales'
        ]),
        ('customer_type', ['Residential', 'Business']),
        ('team', ['Provisioning', 'Repair', 'Field Ops']),
        ('order_type', ['New Connection', 'Repair', 'Upgrade']),
        ('status', ['Completed', 'Pending', 'Cancelled']),
        ('fault_type', [
            'Line Fault', 'No Dial Tone', 'Slow Speed', 'Intermittent Connection',
            'No Broadband Signal'
        ]),
        ('visit_status', ['Completed', 'Missed', 'Rescheduled', 'Cancelled']),
        ('appointment_slot', ['AM', 'PM', 'All Day']),
        ('visit_outcome', ['Fixed', 'Parts Needed', 'Customer No Show', 'Access Issue'])
), cells(table_name, column_name, stray_value) AS (
    SELECT 'dim_customers', 'region', region FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_type', customer_type FROM dim_customers
    UNION ALL SELECT 'dim_engineers', 'region', region FROM dim_engineers
    UNION ALL SELECT 'dim_engineers', 'team', team FROM dim_engineers
    UNION ALL SELECT 'dim_exchanges', 'region', region FROM dim_exchanges
    UNION ALL SELECT 'fact_orders', 'order_type', order_type FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'status', status FROM fact_orders
    UNION ALL SELECT 'fact_fault_tickets', 'fault_type', fault_type FROM fact_fault_tickets
    UNION ALL SELECT 'fact_engineer_visits', 'visit_status', visit_status FROM fact_engineer_visits
    UNION ALL
    SELECT 'fact_engineer_visits', 'appointment_slot', appointment_slot FROM fact_engineer_visits
    UNION ALL
    SELECT 'fact_engineer_visits', 'visit_outcome', visit_outcome FROM fact_engineer_visits
), strays AS (
    SELECT table_name, column_name, stray_value, count(*) AS row_count
    FROM cells JOIN standards USING (column_name)
    WHERE NOT list_contains(standard, stray_value)
    GROUP BY ALL
), spellings AS (
    SELECT column_name AS of_column, unnest(standard) AS suggested_value FROM standards
)
SELECT strays.*, suggested_value
FROM strays LEFT JOIN spellings ON of_column = column_name
    AND lower(suggested_value) = translate(
        trim(stray_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
