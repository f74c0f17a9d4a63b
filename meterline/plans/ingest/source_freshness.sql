WITH arrivals AS (
    SELECT *, loaded_at < '2024-03-16' AS is_known
    FROM (
        SELECT account, 'metering' AS source, start_time::DATE AS usage_date, loaded_at FROM metering_history
        UNION ALL
        SELECT account, 'storage', usage_date, loaded_at FROM storage_usage
        UNION ALL
        SELECT account, 'billing', usage_date, loaded_at FROM usage_in_currency_daily
    )
    WHERE usage_date <= '2024-03-15'
), grid AS (
    SELECT account, unnest(['metering', 'storage', 'billing']) AS source FROM (SELECT DISTINCT account FROM arrivals)
)
SELECT account, source, max(usage_date) FILTER (is_known) AS last_known_date,
       (DATE '2024-03-15' - last_known_date)::INTEGER AS days_behind, count(*) FILTER (NOT is_known) AS n_pending,
       min(usage_date) FILTER (NOT is_known) AS oldest_pending_date
FROM grid LEFT JOIN arrivals USING (account, source)
GROUP BY account, source
