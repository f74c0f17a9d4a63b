SELECT usage_date, account, sum(amount) AS credits, sum(sum(amount)) OVER (PARTITION BY usage_date) AS day_credits
FROM {{dated_metering}}
WHERE amount > 0
GROUP BY usage_date, account
QUALIFY credits * 100 >= day_credits
