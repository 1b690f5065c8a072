SELECT
    day_of_week,
    appointment_slot,
    is_weekend,
    count(*) AS total_visits,
    count(*) FILTER (WHERE visit_outcome = 'Fixed') AS fixed_visits,
    count(*) FILTER (WHERE visit_outcome = 'Parts Needed') AS parts_needed,
    count(*) FILTER (WHERE visit_outcome = 'Customer No Show') AS customer_no_show,
    count(*) FILTER (WHERE visit_outcome = 'Access Issue') AS access_issue,
    total_visits - fixed_visits - parts_needed - customer_no_show - access_issue AS other_outcome
FROM fact_engineer_visits LEFT JOIN dim_date ON date_id = scheduled_date_id
GROUP BY day_of_week, appointment_slot, is_weekend
