-- Every possible number of days divides 360360, so `scaled` is exact.
WITH sums AS (
    SELECT account, sum(march * price) AS cost, count(DISTINCT march_date) AS n,
           cost * (n + 16) * (360360 // n) AS scaled
    FROM {{two_month_metering}} JOIN {{credit_price}} USING (account)
    WHERE month = 202403
    GROUP BY account
)
SELECT (row_number() OVER w)::INTEGER AS rank_no, account, cost::DOUBLE AS mtd, scaled / 360360 AS forecast,
       100 * scaled / nullif(sum(scaled) OVER (), 0) AS share_pct,
       100 * sum(scaled) OVER w / nullif(sum(scaled) OVER (), 0) AS cumulative_pct
FROM sums
WINDOW w AS (ORDER BY scaled DESC, account)
QUALIFY rank_no <= 20
