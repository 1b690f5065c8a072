WITH counts AS (
    SELECT region, customer_id, customer_name, count(DISTINCT ticket_id) AS total_faults
    FROM fact_fault_tickets JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    region,
    row_number() OVER (PARTITION BY region ORDER BY total_faults DESC, customer_id) AS place,
    customer_id,
    customer_name,
    total_faults,
    total_faults / sum(total_faults) OVER (PARTITION BY region) AS region_share
FROM counts
QUALIFY place <= 10
