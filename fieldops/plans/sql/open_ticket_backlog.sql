WITH tickets AS (
    SELECT region, reported_date_id AS reported, resolved_date_id AS resolved, count(*) AS n
    FROM (SELECT DISTINCT * FROM fact_fault_tickets) LEFT JOIN dim_exchanges USING (exchange_id)
    WHERE reported_date_id IN (SELECT date_id FROM dim_date)
    GROUP BY ALL
), grid AS (
    SELECT region, unnest((SELECT list(date_id) FROM dim_date)) AS date_id
    FROM (SELECT DISTINCT region FROM tickets)
), days AS (
    SELECT
        grid.region,
        date_id,
        sum(if(reported = date_id, n, 0))::BIGINT AS opened,
        sum(if(reported <= date_id AND (resolved > date_id) IS NOT FALSE, n, 0))::BIGINT AS open
    FROM grid JOIN tickets ON tickets.region IS NOT DISTINCT FROM grid.region
    GROUP BY ALL
)
SELECT
    region,
    date_id,
    opened AS opened_tickets,
    lag(open, 1, 0) OVER (PARTITION BY region ORDER BY date_id) + opened - open AS closed_tickets,
    open AS open_tickets
FROM days
