-- All four kinds of report line with their figures as doubles.
SELECT account, kind, name, unit, l.mtd / parts AS mtd, l.forecast / parts AS forecast,
       l.prior_month / parts AS prior_month, 100 * (compared - l.prior_month) / nullif(l.prior_month, 0) AS change_pct
FROM {{exact_report_lines}} AS l
