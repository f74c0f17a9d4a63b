WITH figures AS (
    SELECT account, kind, name,
           unnest(['mtd', 'forecast', 'prior_month', 'change']) AS figure,
           unnest([mtd, forecast, prior_month, change_pct]) AS value
    FROM {{legacy_report_lines}}
), rounded AS (
    SELECT *, CASE WHEN figure = 'change' THEN 1 WHEN kind = 'storage' THEN 3 ELSE 2 END AS places,
           [' ###,###.#', ' ###,###.##', ' ###,###,###.###'][places] AS overflow, (10 ** places)::INTEGER AS one,
           round(abs(value)::DECIMAL(38, 8) * one)::HUGEINT AS digits,
           if(digits > 0 AND value < 0, '-', '') AS sign,
           format('{:,}', digits // one) || '.' || lpad((digits % one)::VARCHAR, places, '0') AS magnitude
    FROM figures
), texts AS (
    SELECT *, if(length(magnitude) >= length(overflow), overflow,
                 lpad(sign || magnitude, length(overflow)::INTEGER, ' ')) AS text
    FROM rounded
), lines AS (
    SELECT account, kind, name,
           max(text) FILTER (figure = 'mtd') AS mtd,
           max(text) FILTER (figure = 'forecast') AS forecast,
           max(text) FILTER (figure = 'prior_month') AS prior_month,
           max(text) FILTER (figure = 'change') || '%' AS change
    FROM texts
    GROUP BY ALL
)
SELECT 'account' AS report, * FROM lines WHERE kind IN ('compute', 'storage')
UNION ALL
SELECT 'name', * FROM lines WHERE kind != 'compute'
