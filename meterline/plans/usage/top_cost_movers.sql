-- Every possible number of days divides 360360, so `scaled` is exact.
WITH sums AS (
    SELECT account, name, sum(march) AS mtd, sum(february) AS prior, greatest(count(DISTINCT march_date), 1) AS n,
           (mtd * (n + 16) - prior * n) * (360360 // n) AS scaled
    FROM {{two_month_metering}}
    GROUP BY account, name
    HAVING scaled != 0
)
SELECT account,
       (row_number() OVER (PARTITION BY account ORDER BY abs(scaled) DESC, name NULLS FIRST))::INTEGER AS rank_no,
       name, mtd + 16 * mtd / n AS forecast, prior::DOUBLE AS prior_month, scaled / 360360 AS delta,
       100 * abs(scaled) / sum(abs(scaled)) OVER (PARTITION BY account) AS share_pct
FROM sums
QUALIFY rank_no <= 5
