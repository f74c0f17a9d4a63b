WITH texts AS (
    SELECT request_id, account, if(valid AND has_slack, '```' || message || '```', NULL) AS slack_text,
           if(slack_text IS NOT NULL AND has_teams, concat_ws(chr(10), '```', message, '```'), NULL) AS teams_text
    FROM {{parsed_requests}} LEFT JOIN {{usable_channels}} USING (account)
)
SELECT request_id, account, if(teams_text IS NULL, 400, 200) AS status_code, slack_text, teams_text FROM texts
