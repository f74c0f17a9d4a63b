WITH lines AS {{text_report_lines}}
SELECT 'account' AS report, * EXCLUDE (size) FROM lines WHERE kind IN ('compute', 'storage')
UNION ALL
SELECT 'name', * EXCLUDE (size) FROM lines WHERE kind != 'compute'
