WITH counts AS (
    SELECT count(*) AS placed, count(*) FILTER (WHERE sla_breached) AS late FROM fact_orders
)
SELECT
    round((late / nullif(placed, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS breach_pct_of_all
FROM counts
