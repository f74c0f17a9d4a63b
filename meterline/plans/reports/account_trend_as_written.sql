WITH metered AS (
    SELECT * FROM {{dated_metering}} WHERE credits_used IS NOT NULL AND usage_date <= '2024-03-15'
), candidates AS (
    SELECT account, month, sum(amount) AS c,
           sum(amount) + if(month % 100 = 3, avg(amount) * (DATE '2024-03-31' - max(usage_date)), 0) AS f
    FROM metered
    WHERE month % 100 <= 3
    GROUP BY account, month
    UNION ALL
    SELECT DISTINCT account, 10990101, 0.01, 0.1 FROM metered
), pairs AS (
    SELECT account, coalesce(lead(month) OVER w, month) AS current_key, month AS prior_key,
           coalesce(lead(c) OVER w, c) AS current_c, coalesce(lead(f) OVER w, f) AS current_f, c AS prior_c
    FROM candidates
    WINDOW w AS (PARTITION BY account ORDER BY month)
    QUALIFY row_number() OVER w = 1
)
SELECT account, current_key, prior_key, (price * current_c)::DOUBLE AS mtd, price * current_f AS forecast,
       (price * prior_c)::DOUBLE AS prior_month,
       100 * price::DOUBLE * price * (current_f - prior_c) / nullif(prior_c, 0) AS change_pct
FROM pairs JOIN {{credit_price}} USING (account)
