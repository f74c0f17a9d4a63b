WITH expected AS (
    SELECT account,
           unnest(generate_series(greatest(installed_on, DATE '2024-03-01'), DATE '2024-03-31', INTERVAL 1 DAY))::DATE
               AS d
    FROM account_settings
), missed AS (
    SELECT *, d - (row_number() OVER (PARTITION BY account ORDER BY d))::INTEGER AS stretch
    FROM (SELECT * FROM expected EXCEPT SELECT account, received_at::DATE FROM report_requests)
)
SELECT account, min(d) AS first_date, max(d) AS last_date, count(*)::INTEGER AS n_days, max(d) = '2024-03-31' AS ongoing
FROM missed
GROUP BY account, stretch
