SELECT organization, count(DISTINCT account) AS n_accounts, sum(if(month = 202403, amount, 0)) AS mtd,
       sum(if(usage_date >= '2024-02-15', amount, 0)) AS last_30_days,
       sum(if(usage_date <= '2024-02-14', amount, 0)) AS prior_rolling,
       sum(if(month = 202402, amount, 0)) AS prior_month,
       mtd + 16 * last_30_days / 30 AS forecast,
       100 * (forecast - prior_month) / nullif(prior_month, 0) AS change_pct,
       100 * (mtd - prior_rolling) / nullif(prior_rolling, 0) AS mtd_change_pct
FROM {{dated_billing}}
WHERE usage_date BETWEEN '2024-01-16' AND '2024-03-15'
GROUP BY organization
