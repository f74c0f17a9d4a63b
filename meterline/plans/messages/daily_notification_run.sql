WITH served AS (
    SELECT DATE '2024-03-15' AS as_of, *
    FROM {{report_messages}} JOIN {{usable_channels}} USING (account, report_format)
    WHERE installed_on <= '2024-03-15'
)
SELECT as_of, account, 'slack' AS channel, report_format, '```' || message || '```' AS text FROM served WHERE has_slack
UNION ALL
SELECT as_of, account, 'teams', report_format, concat_ws(chr(10), '```', message, '```') FROM served WHERE has_teams
