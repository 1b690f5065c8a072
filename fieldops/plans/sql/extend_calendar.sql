WITH days AS (
    SELECT unnest(generate_series(
        (SELECT max(full_date) + 1 FROM dim_date),
        (SELECT make_date(year(max(changed_at)), 12, 31) FROM order_feed),
        INTERVAL 1 DAY
    ))::DATE AS d
)
SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_id,
    d AS full_date,
    day(d) AS day,
    month(d) AS month,
    monthname(d) AS month_name,
    quarter(d) AS quarter,
    year(d) AS year,
    dayname(d) AS day_of_week,
    isodow(d) >= 6 AS is_weekend
FROM days
