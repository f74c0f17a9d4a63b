SELECT request_id, account, valid, message FROM {{parsed_requests}}
