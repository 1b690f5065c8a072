SELECT
    customer_type,
    count(*) AS total_faults,
    round((count(*) / nullif(sum(count(*)) OVER (), 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS share_pct
FROM fact_fault_tickets LEFT JOIN dim_customers USING (customer_id)
GROUP BY customer_type
