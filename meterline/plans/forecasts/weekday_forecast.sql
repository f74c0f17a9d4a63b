WITH daily AS (
    SELECT account, name, dense_rank() OVER (ORDER BY account, name) AS series, usage_date, sum(amount) AS credits
    FROM {{dated_metering}}
    WHERE usage_date <= '2024-03-15'
    GROUP BY account, name, usage_date
), active AS (
    SELECT account, name, series, sum(credits) FILTER (usage_date >= '2024-03-01') AS mtd,
           greatest(min(usage_date), DATE '2024-01-20') AS since
    FROM daily
    GROUP BY ALL
    HAVING mtd IS NOT NULL
), calendar AS (
    SELECT *, unnest(generate_series(since, DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS usage_date FROM active
), expected AS (
    SELECT calendar.*, if(usage_date <= '2024-03-15', coalesce(credits, 0), NULL) AS past,
           coalesce(avg(past) OVER (PARTITION BY series, isodow(usage_date)), avg(past) OVER (PARTITION BY series))
               AS usual
    FROM calendar LEFT JOIN daily USING (series, usage_date)
)
SELECT account, name, mtd, count(past)::INTEGER AS n_history_days, mtd + sum(usual) FILTER (past IS NULL) AS forecast
FROM expected
GROUP BY account, name, mtd
