WITH numbered AS (
    SELECT
        ticket_id,
        customer_id,
        if(customer_id IS NULL, NULL, row_number() OVER issued) AS by_number,
        if(customer_id IS NULL, NULL, row_number() OVER reported) AS by_date
    FROM (SELECT DISTINCT * FROM fact_fault_tickets)
    WINDOW
        issued AS (PARTITION BY customer_id ORDER BY ticket_id[4:]::BIGINT),
        reported AS (
            PARTITION BY customer_id ORDER BY reported_date_id NULLS LAST, ticket_id[4:]::BIGINT
        )
)
SELECT
    ticket_id,
    customer_id,
    by_number AS occurrence_number,
    (by_number > 1) IS TRUE AS is_repeat,
    by_date AS occurrence_by_date,
    (by_date > 1) IS TRUE AS is_repeat_by_date
FROM numbered
