WITH split AS (
    SELECT line_id, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') AS has_shape,
           [nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM metering_exports
    WHERE line IS DISTINCT FROM 'account,name,start_time,credits_used_compute,credits_used_cloud_services,credits_used'
), checked AS (
    SELECT line_id,
           CASE WHEN has_shape IS NOT TRUE THEN 'shape'
                WHEN f[1] IS NULL THEN 'account'
                WHEN (strftime(try_strptime(f[3], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[3]) IS NOT TRUE
                    THEN 'time'
                WHEN list_bool_or([NOT regexp_full_match(n, '-?[0-9]{1,14}(\.[0-9]{1,4})?') FOR n IN f[4:6]])
                    THEN 'number'
                ELSE 'ok'
           END AS status,
           if(status = 'ok', f, NULL) AS good
    FROM split
)
SELECT line_id, status, good[1] AS account, good[2] AS name, good[3]::TIMESTAMP AS start_time,
       good[4]::DECIMAL(18, 4) AS credits_used_compute, good[5]::DECIMAL(18, 4) AS credits_used_cloud_services,
       good[6]::DECIMAL(19, 4) AS credits_used
FROM checked
