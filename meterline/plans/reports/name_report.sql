SELECT * FROM {{numeric_report_lines}} WHERE kind != 'compute'
