WITH credits AS (
    SELECT account, if(grouping(name) = 1, 'compute', 'name') AS kind, if(grouping(name) = 1, account, name) AS label,
           sum(march) AS mtd, sum(february) AS prior, greatest(count(DISTINCT march_date), 1) AS n
    FROM {{two_month_metering}}
    GROUP BY GROUPING SETS ((account), (account, name))
)
SELECT account, kind, label AS name, 'credits' AS unit, mtd::DOUBLE AS mtd, mtd * (n + 16) / n AS forecast,
       prior::DOUBLE AS prior_month, 100 * (mtd * (n + 16) - prior * n) / nullif(prior * n, 0) AS change_pct
FROM credits
UNION ALL
SELECT * FROM {{numeric_report_lines}} WHERE kind = 'storage'
UNION ALL
SELECT account, 'total', 'Total Usage', 'USD', sum(amount), sum(amount), NULL, NULL
FROM {{dated_billing}}
WHERE usage_date BETWEEN '2024-02-16' AND '2024-03-15'
GROUP BY account
