WITH march AS (
    SELECT * FROM {{dated_metering}} WHERE usage_date BETWEEN '2024-03-01' AND '2024-03-15'
), accounts AS (
    SELECT account, 16 * sum(amount) / count(DISTINCT usage_date) AS to_come FROM march GROUP BY ALL
), sums AS (
    -- Every possible number of days divides 360360, so `weight` is exact.
    SELECT account, name, sum(amount) AS mtd, count(DISTINCT usage_date) AS n, mtd * (360360 // n) AS weight
    FROM march
    GROUP BY account, name
)
SELECT account, name, mtd, mtd + 16 * mtd / n AS own_forecast,
       mtd + to_come * if(sum(weight) OVER w = 0, 1 / count(*) OVER w, weight / sum(weight) OVER w) AS forecast
FROM sums JOIN accounts USING (account)
WINDOW w AS (PARTITION BY account)
