WITH daily AS (
    SELECT account, usage_date, max(service_level) AS service_level
    FROM usage_in_currency_daily
    WHERE service_level IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY usage_date)
              - row_number() OVER (PARTITION BY account, service_level ORDER BY usage_date) AS stretch
    FROM daily
), periods AS (
    SELECT account, service_level, min(usage_date) AS valid_from, count(*)::INTEGER AS n_days
    FROM stretches
    GROUP BY account, service_level, stretch
)
SELECT account, valid_from, lead(valid_from) OVER w AS valid_to, service_level,
       lag(service_level) OVER w AS previous_level,
       if(service_level = 'Standard', 2, 3.7)::DECIMAL(4, 2) AS price, n_days
FROM periods
WINDOW w AS (PARTITION BY account ORDER BY valid_from)
