WITH named AS (
    SELECT *, first_value(name) OVER (PARTITION BY account, entity_id ORDER BY start_time DESC, name DESC)
               AS current_name
    FROM metering_history
    WHERE start_time < '2024-03-16' AND name IS NOT NULL
), renamed AS (
    SELECT account, entity_id, current_name, min(start_time) FILTER (name = current_name) AS named_since,
           count(DISTINCT name) AS n_names
    FROM named
    GROUP BY ALL
    HAVING n_names >= 2
), figures AS (
    SELECT account, entity_id, sum(march)::DOUBLE AS mtd,
           mtd + 16 * mtd / greatest(count(DISTINCT march_date), 1) AS forecast, sum(february)::DOUBLE AS prior_month,
           100 * (forecast - prior_month) / nullif(prior_month, 0) AS change_pct
    FROM {{two_month_metering}}
    GROUP BY account, entity_id
)
SELECT * FROM renamed JOIN figures USING (account, entity_id)
