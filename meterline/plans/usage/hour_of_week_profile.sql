WITH metering AS {{dated_metering}}, cells AS (
    SELECT account, isodow(start_time) AS weekday, hour(start_time) AS hour_of_day, sum(amount) AS used
    FROM metering
    GROUP BY ALL
), weekdays AS (
    SELECT account, sum(amount) AS all_used, unnest(range(1, 8))::INTEGER AS weekday,
           generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY) AS dates
    FROM metering
    GROUP BY account
), grid AS (
    SELECT *, unnest(range(24))::INTEGER AS hour_of_day
    FROM (SELECT account, all_used, weekday, len([d FOR d IN dates IF isodow(d) = weekday]) AS n_dates FROM weekdays)
)
SELECT account, grid.weekday, grid.hour_of_day, coalesce(used, 0) AS credits,
       credits / nullif(n_dates, 0) AS mean_credits,
       100 * credits / nullif(all_used, 0) AS share_pct
FROM grid LEFT JOIN cells USING (account, weekday, hour_of_day)
