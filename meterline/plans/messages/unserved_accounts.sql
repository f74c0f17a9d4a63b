WITH accounts AS (
    SELECT account FROM {{exact_report_lines}} UNION SELECT account FROM account_settings
)
SELECT account,
       CASE WHEN installed_on IS NULL THEN 'no_settings'
            WHEN installed_on > '2024-03-15' THEN 'not_installed'
            WHEN report_format IS NULL OR report_format NOT IN ('account', 'name') THEN 'unknown_format'
            WHEN (has_slack OR has_teams) IS NOT TRUE THEN 'no_address'
            ELSE 'nothing_to_report' END AS reason
FROM accounts LEFT JOIN {{usable_channels}} USING (account)
WHERE account NOT IN (SELECT account FROM {{daily_notification_run}})
