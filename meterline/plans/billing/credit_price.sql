-- Every account's price per credit as of 2024-03-15.
WITH latest AS (
    SELECT account, usage_date AS level_date, service_level
    FROM usage_in_currency_daily
    WHERE usage_date <= '2024-03-15'
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY usage_date DESC, service_level DESC NULLS LAST) = 1
), metered AS (
    SELECT DISTINCT account FROM metering_history WHERE start_time < '2024-03-16'
)
SELECT account, level_date, service_level,
       (CASE WHEN level_date IS NULL THEN 0 WHEN service_level = 'Standard' THEN 2 ELSE 3.7 END)::DECIMAL(4, 2)
           AS price,
       level_date IS NULL AS rate_missing
FROM latest FULL JOIN metered USING (account)
