SELECT
    CASE grouping(region) WHEN 0 THEN 'region' ELSE 'customer_type' END AS visual,
    coalesce(region, customer_type) AS label,
    count(*) AS total_faults,
    count(*) FILTER (WHERE repeat_fault) AS repeat_faults,
    round((repeat_faults / nullif(total_faults, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS pooled_repeat_pct
FROM fact_fault_tickets JOIN dim_customers USING (customer_id)
WHERE customer_type = 'Business'
GROUP BY GROUPING SETS ((region), (customer_type))
