WITH metering AS {{dated_metering}}, cases AS (
    SELECT account, date_trunc('month', usage_date)::DATE + 14 AS made_on, sum(amount) AS actual,
           sum(amount) FILTER (day(usage_date) <= 15) AS mtd, count(*) FILTER (day(usage_date) <= 15) AS n_rows,
           count(DISTINCT usage_date) FILTER (day(usage_date) <= 15) AS n_days,
           max(usage_date) FILTER (day(usage_date) <= 15) AS last_date
    FROM metering
    WHERE month < 202403
    GROUP BY ALL
    HAVING n_rows > 0
), run_rates AS (
    SELECT account, made_on, sum(amount) AS recent
    FROM cases JOIN metering USING (account)
    WHERE usage_date BETWEEN made_on - 29 AND made_on
    GROUP BY ALL
), forecasts AS (
    SELECT account, actual, unnest(['daily_mean', 'row_mean', 'run_rate']) AS method,
           mtd + unnest([
               (last_day(made_on) - made_on) * mtd / n_days,
               (last_day(made_on) - last_date) * mtd / n_rows,
               (last_day(made_on) - made_on) * recent / 30
           ]) AS forecast
    FROM cases JOIN run_rates USING (account, made_on)
)
SELECT account, method, count(*)::INTEGER AS n_months, avg(forecast - actual) AS mean_error,
       avg(abs(forecast - actual)) AS mean_abs_error
FROM forecasts
GROUP BY ALL
