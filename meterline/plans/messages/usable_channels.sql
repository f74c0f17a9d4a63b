-- Each account's settings, with whether it has a usable address for each channel.
WITH parsed AS (
    SELECT *, if(json_valid(webhooks), webhooks, '{}') AS hooks FROM account_settings
)
SELECT account, report_format, installed_on,
       json_type(hooks, '$.slack_url') = 'VARCHAR' AND json_extract_string(hooks, '$.slack_url') != '' AS has_slack,
       json_type(hooks, '$.teams_url') = 'VARCHAR' AND json_extract_string(hooks, '$.teams_url') != '' AS has_teams
FROM parsed
