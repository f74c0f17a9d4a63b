SELECT * FROM {{account_report}}
