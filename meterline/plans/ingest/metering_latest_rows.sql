SELECT *, count(*) OVER reading AS n_versions,
       sum(coalesce(credits_used, 0)) OVER reading - coalesce(credits_used, 0) AS overcount
FROM metering_history
WINDOW reading AS (PARTITION BY account, service_type, entity_id, name, start_time)
QUALIFY row_number() OVER (
    reading ORDER BY loaded_at DESC, credits_used DESC NULLS LAST, credits_used_compute DESC NULLS LAST,
                     credits_used_cloud_services DESC NULLS LAST
) = 1
