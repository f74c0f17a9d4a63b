WITH sums AS (
    SELECT account, month, date_trunc('hour', start_time) AS peak_hour,
           name AS top_name, sum(amount) AS top_name_credits
    FROM {{dated_metering}}
    GROUP BY ALL
), hourly AS (
    SELECT account, month, count(DISTINCT peak_hour) OVER (PARTITION BY account, month) AS n_hours, peak_hour,
           sum(top_name_credits) OVER w AS peak_credits, count(*) OVER w AS n_names, top_name, top_name_credits
    FROM sums
    WINDOW w AS (PARTITION BY account, peak_hour)
)
SELECT * FROM hourly
QUALIFY row_number() OVER (
    PARTITION BY account, month ORDER BY peak_credits DESC, peak_hour, top_name_credits DESC, top_name NULLS FIRST
) = 1
