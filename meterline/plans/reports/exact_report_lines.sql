-- All four kinds of report line as of 2024-03-15. Figures are whole numbers of parts, of which `parts` make one unit.
WITH costs AS (
    SELECT account, name, usage_date, (amount::DECIMAL(38, 4) * price * 1000000)::HUGEINT AS amount
    FROM {{dated_metering}} JOIN {{credit_price}} USING (account)
), usage AS (
    SELECT account, 'compute' AS kind, account AS name, 'USD' AS unit, 1000000::HUGEINT AS scale, usage_date, amount
    FROM costs
    UNION ALL
    SELECT account, 'name', name, 'USD', 1000000, usage_date, amount FROM costs
    UNION ALL
    SELECT account, 'storage', 'DATABASE_BYTES(GB)', 'GB', 100::HUGEINT * 1073741824, usage_date,
           (coalesce(average_database_bytes, 0)::DECIMAL(38, 2) * 100)::HUGEINT
    FROM storage_usage
), usage_sums AS (
    SELECT account, kind, name, unit, scale,
           sum(if(usage_date >= '2024-03-01', amount, 0)) AS march,
           sum(if(usage_date < '2024-03-01', amount, 0)) AS february,
           greatest(count(DISTINCT usage_date) FILTER (usage_date >= '2024-03-01'), 1) AS n
    FROM usage
    WHERE usage_date BETWEEN '2024-02-01' AND '2024-03-15'
    GROUP BY ALL
), billed_sums AS (
    SELECT account,
           (100 * sum(if(usage_date >= '2024-03-01', amount, 0)))::HUGEINT AS march,
           (100 * sum(if(usage_date >= '2024-02-15', amount, 0)))::HUGEINT AS recent,
           (100 * sum(if(usage_date <= '2024-02-14', amount, 0)))::HUGEINT AS earlier
    FROM {{dated_billing}}
    WHERE usage_date BETWEEN '2024-01-16' AND '2024-03-15'
    GROUP BY ALL
)
SELECT account, kind, name, unit, scale * n AS parts,
       march * n AS mtd, march * (n + 16) AS forecast, february * n AS prior_month, forecast AS compared
FROM usage_sums
UNION ALL
SELECT account, 'total', 'Total Usage', 'USD', 100 * 30, march * 30, march * 30 + recent * 16, earlier * 30, march * 30
FROM billed_sums
