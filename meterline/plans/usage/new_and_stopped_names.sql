WITH sums AS (
    SELECT account, name, sum(if(month = 202403, amount, 0)) AS mtd, sum(if(month = 202402, amount, 0)) AS prior_month,
           min(usage_date) FILTER (amount != 0) AS first_used, max(usage_date) FILTER (amount != 0) AS last_used
    FROM {{dated_metering}}
    WHERE usage_date <= '2024-03-15'
    GROUP BY ALL
)
SELECT account, name,
       CASE WHEN mtd = 0 THEN 'stopped' WHEN first_used < '2024-02-01' THEN 'resumed' ELSE 'new' END AS status,
       mtd, prior_month, first_used, last_used
FROM sums
WHERE (mtd = 0) != (prior_month = 0)
