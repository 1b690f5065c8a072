WITH orders AS (
    SELECT COLUMNS(*)::VARCHAR FROM fact_orders
), tickets AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(resolution_time_hours = 0, 0, resolution_time_hours) AS resolution_time_hours
        )
        FROM fact_fault_tickets
    )
), visits AS (
    SELECT COLUMNS(*)::VARCHAR FROM fact_engineer_visits
), cells AS (
    SELECT 'fact_orders' AS table_name, *
    FROM orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_fault_tickets', *
    FROM tickets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_engineer_visits', *
    FROM visits UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, cell, count(*) AS n, count(cell) AS filled
    FROM cells
    GROUP BY ALL
), listed AS (
    SELECT 'fact_orders' AS table_name, column_name FROM (DESCRIBE fact_orders)
    UNION ALL SELECT 'fact_fault_tickets', column_name FROM (DESCRIBE fact_fault_tickets)
    UNION ALL SELECT 'fact_engineer_visits', column_name FROM (DESCRIBE fact_engineer_visits)
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n - filled), 0)::BIGINT AS null_rows,
    count(cell) AS distinct_values,
    coalesce(max(filled), 0) AS top_value_rows
FROM listed LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
