WITH dates AS (
    SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS as_of,
           date_trunc('month', as_of)::DATE AS month_start
), usage AS (
    SELECT account, 'USD' AS unit, usage_date, sum(amount)::DECIMAL(32, 4) AS amount
    FROM {{dated_metering}} GROUP BY ALL
    UNION ALL
    SELECT account, 'GB', usage_date, sum(coalesce(average_database_bytes, 0))::DECIMAL(32, 4) FROM storage_usage
    GROUP BY ALL
), prices AS (
    SELECT account, usage_date, if(max(service_level) = 'Standard', 2, 3.7) AS price
    FROM usage_in_currency_daily
    GROUP BY ALL
), sums AS (
    SELECT as_of, account, unit, last_day(as_of) - as_of AS remaining,
           sum(if(usage_date >= month_start, amount, 0)) AS so_far,
           sum(if(usage_date < month_start, amount, 0)) AS prior,
           greatest(count(*) FILTER (usage_date >= month_start), 1) AS n
    FROM dates JOIN usage ON usage_date BETWEEN (month_start - INTERVAL 1 MONTH)::DATE AND as_of
    GROUP BY ALL
), priced AS (
    SELECT sums.*, if(unit = 'GB', 1 / 1073741824, coalesce(price, 0)) AS factor
    FROM sums ASOF LEFT JOIN prices ON sums.account = prices.account AND sums.as_of >= prices.usage_date
)
SELECT as_of, account, if(unit = 'GB', 'DATABASE_BYTES(GB)', account) AS name, unit,
       so_far * factor AS mtd, so_far * (n + remaining) * factor / n AS forecast, prior * factor AS prior_month,
       if(prior_month != 0, 100 * ((so_far * (n + remaining) - prior * n) / (prior * n)), NULL) AS change_pct
FROM priced
