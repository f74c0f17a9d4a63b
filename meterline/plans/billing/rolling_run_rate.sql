WITH billed AS (
    SELECT account, usage_date, sum(amount) AS amount FROM {{dated_billing}} GROUP BY ALL
), calendar AS (
    SELECT account, unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE AS usage_date
    FROM billed
    GROUP BY account
), filled AS (
    SELECT account, usage_date, coalesce(amount, 0) AS spend FROM calendar LEFT JOIN billed USING (account, usage_date)
)
SELECT *, sum(spend) OVER (PARTITION BY account, last_day(usage_date) ORDER BY usage_date) AS mtd,
       sum(spend) OVER (PARTITION BY account ORDER BY usage_date ROWS 29 PRECEDING) AS last_30_days,
       mtd + (last_day(usage_date) - usage_date) * last_30_days / 30 AS forecast
FROM filled
