WITH sized AS (
    SELECT account, usage_date, average_database_bytes AS size, strftime(usage_date, '%Y%m') AS month
    FROM storage_usage
    WHERE usage_date <= '2024-03-15' AND average_database_bytes IS NOT NULL
), sums AS (
    SELECT account, coalesce(sum(size) FILTER (month = '202403'), 0) AS c,
           c + coalesce(avg(size) FILTER (month = '202403') * (DATE '2024-03-31' - max(usage_date)), 0) AS f,
           count(*) FILTER (month = '202402') = 0 AS used_fallback,
           if(used_fallback, count(*), sum(size) FILTER (month = '202402')) AS p
    FROM sized
    GROUP BY account
)
SELECT account, c / 1073741824 AS mtd, (f + p) / 1073741824 AS forecast, p / 1073741824 AS prior_month,
       100 * f / nullif(p, 0) AS change_pct, used_fallback
FROM sums
