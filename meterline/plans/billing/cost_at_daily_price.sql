WITH prices AS (
    SELECT account, usage_date, if(max(service_level) = 'Standard', 2, 3.7)::DECIMAL(2, 1) AS price
    FROM usage_in_currency_daily
    GROUP BY ALL
), latest AS (
    SELECT account, arg_max(price, usage_date) AS latest_price FROM prices GROUP BY ALL
)
SELECT account, month, sum(amount) AS credits, sum(amount * coalesce(price, 0)) AS cost,
       sum(amount * coalesce(latest_price, 0)) AS cost_at_latest_price,
       sum(if(price IS NULL, amount, 0)) AS unpriced_credits
FROM {{dated_metering}} ASOF LEFT JOIN prices USING (account, usage_date) LEFT JOIN latest USING (account)
GROUP BY ALL
