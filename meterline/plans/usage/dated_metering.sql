-- Metering rows with their date, their month as YYYYMM, and their credits with null as 0.
SELECT *, start_time::DATE AS usage_date, strftime(start_time, '%Y%m')::INTEGER AS month,
       coalesce(credits_used, 0) AS amount
FROM metering_history
