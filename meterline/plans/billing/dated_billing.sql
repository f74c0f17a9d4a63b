-- Billing rows with their month as YYYYMM, and their dollars with null as 0.
SELECT *, strftime(usage_date, '%Y%m')::INTEGER AS month, coalesce(usage_in_currency, 0) AS amount
FROM usage_in_currency_daily
