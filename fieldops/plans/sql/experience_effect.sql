WITH points AS (
    SELECT fault_type, experience_years AS x, resolution_time_hours AS y
    FROM (SELECT DISTINCT * FROM fact_fault_tickets) JOIN dim_engineers USING (engineer_id)
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    fault_type,
    count(*) AS tickets,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS hours_per_year,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept_hours,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM points
GROUP BY ALL
