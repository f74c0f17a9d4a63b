WITH metered AS (
    SELECT *, month = max(month) OVER (PARTITION BY account) AS is_current,
           month = min(month) OVER (PARTITION BY account) AS is_prior
    FROM {{dated_metering}}
    WHERE credits_used IS NOT NULL AND usage_date <= '2024-03-15' AND month % 100 <= 3
), sums AS (
    SELECT account, name, sum(if(is_current, amount, 0)) AS c, sum(if(is_prior, amount, 0)) AS p,
           c + coalesce(
               avg(amount) FILTER (is_current AND month % 100 = 3) * (DATE '2024-03-31' - max(usage_date)), 0
           ) AS f
    FROM metered
    WHERE is_current OR is_prior
    GROUP BY account, name
)
SELECT account, name, (c * price)::DOUBLE AS mtd, f * price AS forecast, (p * price)::DOUBLE AS prior_month,
       if(p = 0, forecast, 100 * price::DOUBLE * price * (f - p) / p) AS change_pct
FROM sums JOIN {{credit_price}} USING (account)
