WITH daily AS (
    SELECT exchange_id, full_date, count(*) AS tickets
    FROM (SELECT DISTINCT * FROM fact_fault_tickets) JOIN dim_date ON date_id = reported_date_id
    WHERE exchange_id IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT
        today.*,
        coalesce(sum(earlier.tickets), 0) AS total,
        coalesce(sum(earlier.tickets * earlier.tickets), 0) AS squares
    FROM daily AS today LEFT JOIN daily AS earlier ON earlier.exchange_id = today.exchange_id
        AND earlier.full_date BETWEEN today.full_date - 28 AND today.full_date - 1
    WHERE today.tickets >= 3 AND today.full_date >= (SELECT min(full_date) + 28 FROM dim_date)
    GROUP BY ALL
)
SELECT
    exchange_id,
    full_date,
    tickets,
    total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM judged
WHERE 28 * tickets > total
    AND (28 * tickets - total) * (28 * tickets - total) > 9 * (28 * squares - total * total)
