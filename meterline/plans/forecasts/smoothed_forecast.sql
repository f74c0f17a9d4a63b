WITH RECURSIVE daily AS MATERIALIZED (
    SELECT account, usage_date, sum(amount) AS credits
    FROM {{dated_metering}}
    WHERE usage_date <= '2024-03-15'
    GROUP BY ALL
), states AS (
    SELECT account, min(usage_date) AS on_date, 1 AS n_days, sum(credits) FILTER (usage_date >= '2024-03-01') AS mtd,
           arg_min(credits, usage_date)::DOUBLE AS level, 0::DOUBLE AS trend
    FROM daily
    GROUP BY account
    HAVING mtd IS NOT NULL
    UNION ALL
    SELECT s.account, on_date + 1, n_days + 1, mtd, 0.2 * coalesce(credits, 0) + 0.8 * (s.level + s.trend) AS new_level,
           0.05 * (new_level - s.level) + 0.95 * s.trend
    FROM states AS s LEFT JOIN daily ON daily.account = s.account AND usage_date = on_date + 1
    WHERE on_date < '2024-03-15'
)
SELECT account, n_days, mtd, level, trend,
       mtd + list_sum([greatest(0, level + h * trend) FOR h IN range(1, 17)]) AS forecast
FROM states
WHERE on_date = '2024-03-15'
