WITH hours AS (
    SELECT * FROM (
        SELECT account, coalesce(name, '') AS name, start_time, credits_used, line_id
        FROM {{load_metering_exports}}
        WHERE status = 'ok'
        UNION ALL
        SELECT account, coalesce(name, ''), start_time, credits_used, NULL FROM {{metering_latest_rows}}
    )
    QUALIFY line_id IS NOT DISTINCT FROM max(line_id) OVER (PARTITION BY account, name, start_time)
), charges AS {{merge_billing_restatements}}, figures AS (
    SELECT account, start_time::DATE AS usage_date, credits_used AS credits FROM hours
    UNION ALL BY NAME SELECT account, usage_date, bytes FROM {{storage_daily_filled}}
    UNION ALL BY NAME SELECT account, usage_date, usage_in_currency AS billed FROM charges
    UNION ALL BY NAME SELECT account, start_time::DATE AS usage_date, credits_used AS raw_credits FROM metering_history
    UNION ALL BY NAME SELECT account, usage_date, average_database_bytes AS raw_bytes FROM storage_usage
    UNION ALL BY NAME SELECT account, usage_date, usage_in_currency AS raw_billed FROM usage_in_currency_daily
), months AS (
    SELECT account, last_day(usage_date) AS month_end,
           coalesce(sum(COLUMNS(* EXCLUDE (account, usage_date))), 0)
    FROM figures
    WHERE usage_date <= DATE '2024-03-31'
    GROUP BY ALL
), priced AS (
    SELECT *, coalesce((
        SELECT if(service_level = 'Standard', 2, 3.7) FROM charges
        WHERE charges.account = months.account AND usage_date <= month_end
        ORDER BY usage_date DESC, service_level DESC NULLS LAST
        LIMIT 1
    ), 0) AS price
    FROM months
)
SELECT account, (year(month_end) * 100 + month(month_end))::INT AS month, credits, price,
       credits * price AS compute_cost, bytes::DOUBLE / 1073741824 AS storage_gb, billed, raw_credits,
       raw_bytes::DOUBLE / 1073741824 AS raw_storage_gb, raw_billed
FROM priced
