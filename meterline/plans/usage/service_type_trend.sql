WITH pairs AS (
    SELECT account, service_type, sum(march * price) AS so_far, sum(february * price) AS prior,
           greatest(count(DISTINCT march_date), 1) AS n
    FROM {{two_month_metering}} JOIN {{credit_price}} USING (account)
    GROUP BY ALL
)
SELECT service_type, count(*) AS n_accounts, sum(so_far)::DOUBLE AS mtd, sum(so_far + 16 * so_far / n) AS forecast,
       sum(prior)::DOUBLE AS prior_month, 100 * (forecast - prior_month) / nullif(prior_month, 0) AS change_pct
FROM pairs
GROUP BY service_type
