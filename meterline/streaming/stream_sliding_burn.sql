WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{dated_metering}}
)
SELECT account, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_rows, sum(amount) AS credits,
       sum(coalesce(credits_used_cloud_services, 0)) AS cloud_services_credits
FROM windowed
GROUP BY ALL
