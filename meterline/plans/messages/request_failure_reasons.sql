WITH failures AS (
    SELECT account, received_at, if(json_valid(body), body, 'null') AS json,
           CASE WHEN json_type(json) != 'OBJECT' THEN 'not_an_object'
                WHEN json_type(json, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
                WHEN request_id IN (SELECT request_id FROM {{parsed_requests}} WHERE NOT valid) THEN 'bad_row'
                WHEN account NOT IN (SELECT account FROM account_settings) THEN 'no_settings'
                WHEN slack_text IS NULL THEN 'no_slack_address'
                ELSE 'no_teams_address' END AS reason
    FROM report_requests JOIN {{handle_requests}} USING (request_id, account)
    WHERE status_code = 400
)
SELECT account, reason, count(*) AS n_requests, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM failures
GROUP BY ALL
