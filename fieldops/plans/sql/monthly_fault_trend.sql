WITH months AS (
    SELECT year, month, fault_type, count(*) AS monthly_faults
    FROM fact_fault_tickets LEFT JOIN dim_date ON date_id = reported_date_id
    GROUP BY ALL
)
SELECT *, (sum(monthly_faults) OVER so_far)::BIGINT AS running_total
FROM months
WINDOW so_far AS (PARTITION BY fault_type ORDER BY year NULLS FIRST, month NULLS FIRST)
