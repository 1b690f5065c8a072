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
), cells(table_name, record_id, column_name, old_value) AS (
    SELECT 'dim_customers', customer_id, 'region', region FROM dim_customers
    UNION SELECT 'dim_customers', customer_id, 'customer_type', customer_type FROM dim_customers
    UNION SELECT 'dim_engineers', engineer_id, 'region', region FROM dim_engineers
    UNION SELECT 'dim_engineers', engineer_id, 'team', team FROM dim_engineers
    UNION SELECT 'dim_exchanges', exchange_id, 'region', region FROM dim_exchanges
    UNION SELECT 'fact_orders', order_id, 'order_type', order_type FROM fact_orders
    UNION SELECT 'fact_orders', order_id, 'status', status FROM fact_orders
    UNION SELECT 'fact_fault_tickets', ticket_id, 'fault_type', fault_type FROM fact_fault_tickets
    UNION SELECT
        'fact_engineer_visits',
        visit_id,
        unnest(['visit_status', 'appointment_slot', 'visit_outcome']),
        unnest([visit_status, appointment_slot, visit_outcome])
    FROM fact_engineer_visits
), spelt AS (
    SELECT cells.*, new_value
    FROM cells JOIN (SELECT column_name, unnest(standard) AS new_value FROM standards)
        USING (column_name)
    WHERE lower(new_value) = translate(
        trim(old_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
), orders AS (
    SELECT *, order_id IN (
        SELECT record_id FROM spelt WHERE column_name = 'status' AND new_value = 'Completed'
    ) AS completed
    FROM fact_orders
), named(table_name, column_name, id) AS (
    SELECT
        unnest(['dim_customers', 'dim_engineers', 'dim_exchanges']),
        unnest(['customer_id', 'engineer_id', 'exchange_id']),
        unnest([customer_id, engineer_id, exchange_id])
    FROM (
        FROM fact_orders
        UNION ALL BY NAME FROM fact_fault_tickets
        UNION ALL BY NAME FROM fact_engineer_visits
    )
    EXCEPT SELECT 'dim_customers', 'customer_id', customer_id FROM dim_customers
    EXCEPT SELECT 'dim_engineers', 'engineer_id', engineer_id FROM dim_engineers
    EXCEPT SELECT 'dim_exchanges', 'exchange_id', exchange_id FROM dim_exchanges
)
SELECT * FROM (
    FROM spelt
    UNION SELECT
        'fact_orders', order_id, 'sla_breached', sla_breached::VARCHAR,
        if(completed, actual_completion_days > sla_target_days, false)::VARCHAR
    FROM orders
    UNION SELECT
        'fact_orders', order_id, 'actual_completion_days', actual_completion_days::VARCHAR, NULL
    FROM orders
    WHERE NOT completed
    UNION SELECT
        'fact_fault_tickets', ticket_id, 'resolved_date_id', resolved_date_id::VARCHAR,
        strftime(full_date + to_minutes(round(resolution_time_hours * 60)::BIGINT), '%Y%m%d')
    FROM fact_fault_tickets JOIN dim_date ON date_id = reported_date_id
    WHERE resolution_time_hours IS NOT NULL
    UNION SELECT table_name, id, column_name, NULL, id FROM named
)
WHERE old_value IS DISTINCT FROM new_value
