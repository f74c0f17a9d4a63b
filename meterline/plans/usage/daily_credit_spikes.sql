WITH daily AS (
    SELECT account, name, usage_date, sum(amount) AS credits FROM {{dated_metering}} GROUP BY ALL HAVING credits > 0
), compared AS (
    SELECT *, median(credits::DECIMAL(30, 5)) OVER w AS usual, (count(*) OVER w)::INTEGER AS n_baseline_days
    FROM daily
    WINDOW w AS (
        PARTITION BY account, name ORDER BY usage_date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT account, name, usage_date, credits, usual::DOUBLE AS baseline, n_baseline_days, credits / usual AS ratio
FROM compared
WHERE n_baseline_days >= 7 AND credits > 3 * usual
