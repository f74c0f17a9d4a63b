SELECT account, min(usage_date) AS first_date, count(DISTINCT database_id) AS n_databases,
       sum(coalesce(average_database_bytes, 0)) / 1073741824 AS mtd_gb,
       (SELECT max(usage_date) FROM storage_usage WHERE account = march.account AND usage_date < '2024-02-01')
           AS last_earlier_date
FROM storage_usage AS march
WHERE usage_date BETWEEN '2024-03-01' AND '2024-03-15'
  AND account NOT IN (SELECT account FROM storage_usage WHERE usage_date BETWEEN '2024-02-01' AND '2024-02-29')
GROUP BY account
