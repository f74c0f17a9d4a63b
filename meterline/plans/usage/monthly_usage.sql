SELECT account, if(grouping(name) = 1, 'account', 'name') AS level, name, month,
       sum(coalesce(credits_used_compute, 0)) AS credits_compute,
       sum(coalesce(credits_used_cloud_services, 0)) AS credits_cloud_services, sum(amount) AS credits,
       count(DISTINCT usage_date)::INTEGER AS n_days, max(start_time) AS last_start_time,
       credits + if(month = 202403, 16, 0) * credits / n_days AS forecast
FROM {{dated_metering}}
WHERE usage_date <= '2024-03-15'
GROUP BY GROUPING SETS ((account, month), (account, month, name))
