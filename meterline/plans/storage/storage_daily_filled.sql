WITH readings AS {{storage_readings}}, calendar AS (
    SELECT account, database_id,
           unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE AS usage_date
    FROM readings
    GROUP BY account, database_id
)
SELECT calendar.*, bytes, (calendar.usage_date - readings.usage_date)::INTEGER AS days_stale,
       bytes::DECIMAL(38, 2) - lag(bytes) OVER (PARTITION BY account, database_id ORDER BY calendar.usage_date)
           AS growth_bytes
FROM calendar ASOF JOIN readings USING (account, database_id, usage_date)
