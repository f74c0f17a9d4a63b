WITH steps AS (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY account, name ORDER BY start_time) + INTERVAL 1 HOUR
               AS opens
    FROM metering_history
    WHERE credits_used > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account, name ORDER BY start_time) AS session_no FROM steps
)
SELECT account, name, min(start_time) AS session_start, max(start_time) + INTERVAL 1 HOUR AS session_end,
       count(*) AS n_rows, sum(credits_used) AS credits
FROM numbered
GROUP BY account, name, session_no
