WITH daily AS (
    SELECT account, usage_date - DATE '2024-03-31' AS x, sum(bytes) / 1073741824 AS gb
    FROM {{storage_readings}}
    WHERE usage_date BETWEEN '2024-02-15' AND '2024-03-15'
    GROUP BY ALL
)
SELECT account, count(*)::INTEGER AS n_days, arg_max(gb, x) AS latest_gb,
       if(min(gb) = max(gb), 0, regr_slope(gb, x)) AS gb_per_day,
       greatest(avg(gb) - gb_per_day * avg(x), 0) AS month_end_gb
FROM daily
GROUP BY account
