WITH flagged AS (
    SELECT *, loaded_at >= date_trunc('month', start_time) + INTERVAL 1 MONTH AS is_late FROM {{dated_metering}}
)
SELECT account, month, sum(if(is_late, 0, amount)) AS credits_at_close, sum(amount) AS credits_final,
       count(*) FILTER (is_late) AS n_late,
       100 * (credits_final - credits_at_close) / nullif(credits_at_close, 0) AS revision_pct,
       max(loaded_at) AS settled_at
FROM flagged
GROUP BY account, month
