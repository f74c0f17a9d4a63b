WITH versions AS (
    SELECT account, coalesce(name, '') AS name, start_time, credits_used, line_id
    FROM {{load_metering_exports}}
    WHERE status = 'ok'
    UNION ALL
    SELECT account, coalesce(name, ''), start_time, credits_used, NULL FROM metering_history
), merged AS (
    SELECT *, bool_or(line_id IS NULL) OVER w AS was_stored
    FROM versions
    WINDOW w AS (PARTITION BY account, name, start_time)
    QUALIFY line_id IS NOT DISTINCT FROM max(line_id) OVER w
)
SELECT account, start_time::DATE AS usage_date, count(*) AS n_rows, count(line_id) FILTER (was_stored) AS n_updated,
       count(line_id) FILTER (NOT was_stored) AS n_inserted, sum(coalesce(credits_used, 0)) AS credits
FROM merged
GROUP BY ALL
