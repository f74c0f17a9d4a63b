-- All four kinds of report line with their legacy figures, as of 2024-03-15.
SELECT account, 'compute' AS kind, account AS name, mtd, forecast, prior_month, change_pct
FROM {{account_trend_as_written}}
UNION ALL
SELECT account, 'name', name, mtd, forecast, prior_month, change_pct FROM {{name_trend_as_written}}
UNION ALL
SELECT account, 'storage', 'DATABASE_BYTES(GB)', mtd, forecast, prior_month, change_pct
FROM {{storage_trend_as_written}}
UNION ALL
SELECT account, kind, name, mtd, forecast, prior_month, change_pct FROM {{numeric_report_lines}} WHERE kind = 'total'
