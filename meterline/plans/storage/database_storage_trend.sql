WITH recent AS (
    SELECT *, usage_date >= '2024-03-01' AS in_march, coalesce(average_database_bytes, 0) AS size,
           first_value(database_name) OVER (
               PARTITION BY account, database_id ORDER BY usage_date DESC, database_name DESC NULLS LAST
           ) AS latest_name
    FROM storage_usage
    WHERE usage_date BETWEEN '2024-02-01' AND '2024-03-15'
), sums AS (
    SELECT account, database_id, latest_name,
           sum(if(in_march, size, 0)) AS march, sum(if(in_march, 0, size)) AS february,
           greatest(count(DISTINCT usage_date) FILTER (in_march), 1) AS n
    FROM recent
    GROUP BY ALL
)
SELECT account, database_id, latest_name AS database_name, march / 1073741824 AS mtd, mtd + 16 * mtd / n AS forecast,
       february / 1073741824 AS prior_month, 100 * (forecast - prior_month) / nullif(prior_month, 0) AS change_pct,
       100 * march / nullif(sum(march) OVER (PARTITION BY account), 0) AS share_pct
FROM sums
