WITH used AS (
    SELECT * FROM metering_history
    WHERE start_time::DATE BETWEEN DATE '2024-02-15' AND DATE '2024-03-15'
        AND service_type = 'WAREHOUSE' AND entity_id IS NOT NULL AND credits_used > 0
), hours AS (
    SELECT DISTINCT account, entity_id, date_trunc('hour', start_time) AS clock_hour FROM used
), warehouses AS (
    SELECT account, entity_id, first(name ORDER BY start_time DESC, name DESC NULLS LAST) AS name,
           sum(credits_used) AS credits, count(DISTINCT date_trunc('hour', start_time))::INT AS n_hours
    FROM used
    GROUP BY ALL
), sized AS (
    SELECT hours.*, n_hours FROM hours JOIN warehouses USING (account, entity_id)
), partners AS (
    SELECT account, own.entity_id, other.entity_id AS partner_id, count(*)::INT AS shared,
           shared / (own.n_hours + other.n_hours - shared) AS overlap
    FROM sized AS own JOIN sized AS other USING (account, clock_hour)
    WHERE own.entity_id != other.entity_id
    GROUP BY account, own.entity_id, other.entity_id, own.n_hours, other.n_hours
    QUALIFY row_number() OVER (PARTITION BY account, own.entity_id ORDER BY overlap DESC, partner_id) = 1
)
SELECT warehouses.*, partner_id, coalesce(shared, 0) AS shared_hours, 100 * coalesce(overlap, 0) AS overlap_pct
FROM warehouses LEFT JOIN partners USING (account, entity_id)
