SELECT * EXCLUDE (kind) FROM {{numeric_report_lines}} WHERE kind IN ('compute', 'storage')
