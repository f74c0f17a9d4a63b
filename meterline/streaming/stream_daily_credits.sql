SELECT account, usage_date, count(*) AS n_rows, sum(amount) AS credits, max(start_time) AS last_start_time
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {{dated_metering}})
GROUP BY ALL
