WITH sizes AS (
    SELECT account, usage_date AS size_date, sum(bytes) / 1073741824 AS size_gb
    FROM {{storage_readings}}
    WHERE usage_date BETWEEN '2024-03-09' AND '2024-03-15'
    GROUP BY account, usage_date
    QUALIFY usage_date = max(usage_date) OVER (PARTITION BY account)
), used AS (
    SELECT account, usage_date FROM {{dated_metering}} WHERE amount > 0 AND usage_date <= '2024-03-15'
)
SELECT *, (SELECT max(usage_date) FROM used WHERE used.account = sizes.account) AS last_used
FROM sizes
WHERE size_gb > 0 AND account NOT IN (SELECT account FROM used WHERE usage_date >= '2024-03-09')
