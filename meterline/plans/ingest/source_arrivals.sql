-- The date and load time of every row of the three usage sources.
SELECT 'metering' AS source, start_time::DATE AS usage_date, loaded_at FROM metering_history
UNION ALL
SELECT 'storage', usage_date, loaded_at FROM storage_usage
UNION ALL
SELECT 'billing', usage_date, loaded_at FROM usage_in_currency_daily
