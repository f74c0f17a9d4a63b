WITH attempts AS (
    SELECT *, valid AND row_number() OVER (
               PARTITION BY account, run_id, batch_no ORDER BY valid DESC, received_at, request_id
           ) = 1 AS is_used
    FROM {{parsed_requests}}
), runs AS (
    SELECT account, run_id, count(*) AS n_requests, count(*) FILTER (is_used) AS n_batches,
           coalesce(flatten(list(lines ORDER BY batch_no) FILTER (is_used)), []) AS all_lines,
           count(*) FILTER (is_used AND batch_no >= 0) <= max(batch_no) AS has_gap
    FROM attempts
    GROUP BY account, run_id
)
SELECT account, run_id, n_requests, n_batches, len(all_lines) AS n_rows, has_gap,
       CASE WHEN n_batches > 0 THEN array_to_string(
           if(n_rows > 0, ['Account             | Forecast*    | Change', repeat('-', 43)], []) || all_lines
               || ['* Forecast components may be ±15-25%'],
           chr(10)
       ) END AS message
FROM runs
