SELECT account, n_rows, message FROM {{report_messages}} WHERE report_format = 'account'
