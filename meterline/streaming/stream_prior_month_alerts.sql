WITH metering AS {{dated_metering}}, limits AS (
    SELECT account, strftime(start_time + INTERVAL 1 MONTH, '%Y%m')::INTEGER AS next_month, sum(amount) AS prior_month
    FROM metering
    GROUP BY ALL
    HAVING prior_month > 0
), totals AS (
    SELECT *, sum(amount) OVER (PARTITION BY account, month ORDER BY start_time) AS so_far FROM metering
)
SELECT account, month, prior_month, start_time AS crossed_at, so_far AS credits_at_crossing,
       (last_day(usage_date) - usage_date)::INTEGER AS days_left
FROM totals JOIN limits USING (account)
WHERE month = next_month AND so_far > prior_month
QUALIFY row_number() OVER (PARTITION BY account, month ORDER BY start_time) = 1
