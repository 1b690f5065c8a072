WITH known AS (
    SELECT full_date FROM dim_date UNION ALL SELECT changed_at::DATE FROM order_feed
), days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS d
    FROM known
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
