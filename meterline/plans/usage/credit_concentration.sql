WITH sums AS (
    SELECT account, month, name, sum(amount) AS used FROM {{dated_metering}} GROUP BY ALL HAVING used > 0
), ranked AS (
    SELECT *, row_number() OVER w AS place,
           sum(used) OVER w >= 0.8 * sum(used) OVER (PARTITION BY account, month) AS reached
    FROM sums
    WINDOW w AS (PARTITION BY account, month ORDER BY used DESC, name NULLS FIRST)
)
SELECT account, month, count(*) AS n_names, sum(used) AS credits, max(name) FILTER (place = 1) AS top_name,
       100 * max(used) / credits AS top_share_pct, min(place) FILTER (reached) AS names_for_80_pct
FROM ranked
GROUP BY account, month
