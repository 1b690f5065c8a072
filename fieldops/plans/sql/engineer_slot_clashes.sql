WITH slots AS (
    SELECT engineer_id, scheduled_date_id, appointment_slot AS slot, count(DISTINCT visit_id) AS n
    FROM fact_engineer_visits
    WHERE appointment_slot IN ('AM', 'PM', 'All Day')
        AND visit_status IS DISTINCT FROM 'Cancelled'
        AND scheduled_date_id IN (SELECT date_id FROM dim_date)
    GROUP BY ALL
), rivals AS (
    SELECT engineer_id, scheduled_date_id, own.slot, own.n, sum(other.n) - 1 AS others
    FROM slots AS own JOIN slots AS other USING (engineer_id, scheduled_date_id)
    WHERE own.slot = other.slot OR 'All Day' IN (own.slot, other.slot)
    GROUP BY ALL
)
SELECT
    engineer_id,
    scheduled_date_id,
    sum(n)::BIGINT AS bookings,
    sum(if(others > 0, n, 0))::BIGINT AS clashing_visits,
    (sum(n * others) // 2)::BIGINT AS clashing_pairs
FROM rivals
GROUP BY ALL
HAVING clashing_pairs > 0
