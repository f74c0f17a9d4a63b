WITH daily AS (
    SELECT if(grouping(name) = 1, 'account', 'name') AS level, account, name, usage_date, sum(amount) AS credits
    FROM {{dated_metering}}
    WHERE month < 202403
    GROUP BY GROUPING SETS ((account, usage_date), (account, name, usage_date))
), grid AS (
    SELECT *, last_day(usage_date) AS month_end, unnest(generate_series(1, day(month_end)))::INTEGER AS day_of_month
    FROM daily
), cases AS (
    SELECT level, day_of_month, count(*) FILTER (day(usage_date) <= day_of_month) AS n, sum(credits) * n AS base,
           sum(credits) FILTER (day(usage_date) <= day_of_month) * (n + day(month_end) - day_of_month) - base AS miss
    FROM grid
    GROUP BY level, account, name, month_end, day_of_month
    HAVING base > 0
)
SELECT level, day_of_month, count(*) AS n_cases, count(*) FILTER (abs(miss) <= 0.15 * base) AS n_within_15,
       count(*) FILTER (abs(miss) <= 0.25 * base) AS n_within_25, 100 * avg(miss / base) AS mean_error_pct,
       100 * avg(abs(miss) / base) AS mean_abs_error_pct
FROM cases
GROUP BY ALL
