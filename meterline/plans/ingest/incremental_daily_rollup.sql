SELECT account, name, usage_date, count(*) AS n_rows, sum(coalesce(credits_used_compute, 0)) AS credits_compute,
       sum(coalesce(credits_used_cloud_services, 0)) AS credits_cloud_services, sum(amount) AS credits,
       max(loaded_at) AS last_loaded_at
FROM {{dated_metering}}
GROUP BY ALL
