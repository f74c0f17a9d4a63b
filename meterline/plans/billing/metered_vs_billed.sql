WITH sides AS (
    SELECT account, usage_date, amount AS used, NULL AS charged FROM {{dated_metering}}
    UNION ALL
    SELECT account, usage_date, NULL, coalesce(quantity, 0) FROM usage_in_currency_daily WHERE usage_type = 'compute'
)
SELECT account, usage_date, coalesce(sum(used), 0) AS metered, coalesce(sum(charged), 0) AS billed,
       metered - billed AS difference,
       CASE WHEN count(charged) = 0 THEN 'unbilled' WHEN count(used) = 0 THEN 'unmetered' ELSE 'mismatch' END AS status
FROM sides
GROUP BY account, usage_date
HAVING difference != 0
