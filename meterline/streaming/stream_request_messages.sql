SELECT account, run_id, batch_no, count(*) OVER batch AS n_attempts,
       count(*) FILTER (NOT valid) OVER batch AS n_invalid,
       if(valid, r.request_id, NULL) AS request_id, if(valid, r.received_at, NULL) AS received_at, message
FROM {{parsed_requests}} AS r
WINDOW batch AS (PARTITION BY account, run_id, batch_no)
QUALIFY row_number() OVER (batch ORDER BY valid DESC, r.received_at, r.request_id) = 1
