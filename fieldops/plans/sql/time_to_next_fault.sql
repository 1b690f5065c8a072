WITH days AS (
    SELECT DISTINCT customer_id, customer_type, full_date
    FROM fact_fault_tickets
    JOIN dim_customers USING (customer_id)
    JOIN dim_date ON date_id = reported_date_id
), spells AS (
    SELECT
        customer_type,
        lead(full_date) OVER w IS NOT NULL AS failed,
        coalesce(lead(full_date) OVER w, (SELECT max(full_date) FROM dim_date)) - full_date AS days
    FROM days
    WINDOW w AS (PARTITION BY customer_id ORDER BY full_date)
), steps AS (
    SELECT
        customer_type,
        days,
        (sum(count(*)) OVER (PARTITION BY customer_type ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (WHERE failed) AS failures
    FROM spells
    GROUP BY customer_type, days
)
SELECT
    *, product(1 - failures / at_risk) OVER (PARTITION BY customer_type ORDER BY days) AS survival
FROM steps
WHERE failures > 0
