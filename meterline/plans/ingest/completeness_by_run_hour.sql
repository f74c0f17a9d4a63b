SELECT source, run_hour::INTEGER AS run_hour,
       count(*) FILTER (loaded_at < usage_date + to_hours(24 + run_hour)) AS n_loaded,
       100 * n_loaded / count(*) AS loaded_pct
FROM (SELECT *, unnest(range(73)) AS run_hour FROM {{source_arrivals}})
GROUP BY source, run_hour
