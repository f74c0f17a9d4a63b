WITH billed AS (
    SELECT account, date_trunc('month', usage_date)::TIMESTAMP AS month_start, sum(amount) AS amount
    FROM {{dated_billing}}
    GROUP BY ALL
), calendar AS (
    SELECT account, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM billed
    GROUP BY account
), filled AS (
    SELECT account, month_start, coalesce(amount, 0) AS spend
    FROM calendar LEFT JOIN billed USING (account, month_start)
)
SELECT account, strftime(month_start, '%Y%m')::INTEGER AS month, spend,
       100 * (spend - lag(spend) OVER w) / nullif(lag(spend) OVER w, 0) AS change_pct,
       100 * (spend - lag(spend, 12) OVER w) / nullif(lag(spend, 12) OVER w, 0) AS yearly_change_pct,
       sum(spend) OVER (PARTITION BY account, year(month_start) ORDER BY month_start) AS year_to_date
FROM filled
WINDOW w AS (PARTITION BY account ORDER BY month_start)
