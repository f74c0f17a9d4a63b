WITH versions (version, cutoff) AS (
    VALUES ('sent', TIMESTAMP '2024-03-16'), ('final', TIMESTAMP 'infinity')
), prices AS (
    SELECT version, account, if(service_level = 'Standard', 2, 3.7)::DOUBLE AS price
    FROM usage_in_currency_daily JOIN versions ON loaded_at < cutoff
    WHERE usage_date <= '2024-03-15'
    QUALIFY row_number() OVER (
        PARTITION BY version, account ORDER BY usage_date DESC, service_level DESC NULLS LAST
    ) = 1
), usage AS (
    SELECT account, 'USD' AS unit, usage_date, amount::DECIMAL(38, 4) AS amount, loaded_at FROM {{dated_metering}}
    UNION ALL
    SELECT account, 'GB', usage_date, coalesce(average_database_bytes, 0), loaded_at FROM storage_usage
), sums AS (
    SELECT version, account, unit,
           sum(if(usage_date >= '2024-03-01', amount, 0)) AS march,
           sum(if(usage_date < '2024-03-01', amount, 0)) AS february,
           greatest(count(DISTINCT usage_date) FILTER (usage_date >= '2024-03-01'), 1) AS n
    FROM usage JOIN versions ON loaded_at < cutoff
    WHERE usage_date BETWEEN '2024-02-01' AND '2024-03-15'
    GROUP BY ALL
), lines AS (
    SELECT version, account, unit, if(unit = 'GB', 1 / 1073741824, coalesce(price, 0)) AS factor,
           march * factor AS mtd, march * (n + 16) / n * factor AS forecast, february * factor AS prior_month,
           if(prior_month = 0, NULL, 100 * (march * (n + 16) - february * n) / (february * n)) AS change_pct
    FROM sums LEFT JOIN prices USING (version, account)
)
SELECT account, unit, s.mtd AS sent_mtd, f.mtd AS final_mtd, s.forecast AS sent_forecast, f.forecast AS final_forecast,
       s.prior_month AS sent_prior_month, f.prior_month AS final_prior_month,
       s.change_pct AS sent_change_pct, f.change_pct AS final_change_pct
FROM (FROM lines WHERE version = 'final') AS f LEFT JOIN (FROM lines WHERE version = 'sent') AS s USING (account, unit)
