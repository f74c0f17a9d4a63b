WITH daily AS (
    SELECT account, month, coalesce(sum(credits_used_compute), 0) AS compute,
           coalesce(sum(credits_used_cloud_services), 0) AS cloud
    FROM {{dated_metering}}
    GROUP BY account, month, usage_date
)
SELECT account, month, sum(compute) AS credits_compute, sum(cloud) AS credits_cloud_services,
       100 * sum(cloud) / nullif(sum(compute), 0) AS overhead_pct,
       count(*) FILTER (cloud > 0.1 * compute) AS n_days_over,
       sum(greatest(cloud - 0.1 * compute, 0))::DECIMAL(38, 6) AS excess_credits
FROM daily
GROUP BY account, month
