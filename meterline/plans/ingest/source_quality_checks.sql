WITH rules AS (
    SELECT source, unnest(names) AS rule
    FROM (VALUES
        ('metering', ['null_amount', 'repeated', 'negative_amount', 'sum_mismatch', 'off_hour', 'unnamed']),
        ('storage', ['null_amount', 'repeated', 'negative_amount']),
        ('billing', ['null_amount', 'repeated', 'odd_level'])
    ) AS listed (source, names)
), checked AS (
    SELECT 'metering' AS source, account, [
               if(credits_used IS NULL, 'null_amount', ''),
               if(credits_used < 0, 'negative_amount', ''),
               if(credits_used != credits_used_compute::DECIMAL(38, 4) + credits_used_cloud_services,
                  'sum_mismatch', ''),
               if(start_time != date_trunc('hour', start_time), 'off_hour', ''),
               if(coalesce(name, '') = '', 'unnamed', ''),
               if(row_number() OVER (
                   PARTITION BY account, service_type, entity_id, name, start_time, credits_used_compute,
                                credits_used_cloud_services, credits_used
               ) > 1, 'repeated', '')
           ] AS broken
    FROM metering_history
    UNION ALL
    SELECT 'storage', account, [
               if(average_database_bytes IS NULL, 'null_amount', ''),
               if(average_database_bytes < 0, 'negative_amount', ''),
               if(row_number() OVER (
                   PARTITION BY account, usage_date, database_id, database_name, average_database_bytes
               ) > 1, 'repeated', '')
           ]
    FROM storage_usage
    UNION ALL
    SELECT 'billing', account, [
               if(usage_in_currency IS NULL, 'null_amount', ''),
               if(service_level IS NULL
                      OR (service_level != 'Standard' AND lower(trim(service_level, ' ')) = 'standard'),
                  'odd_level', ''),
               if(row_number() OVER (
                   PARTITION BY account, usage_date, organization, contract_number, region, service_level, usage_type,
                                quantity, usage_in_currency
               ) > 1, 'repeated', '')
           ]
    FROM usage_in_currency_daily
)
SELECT source, rule, count(account) AS n_rows, count(account) FILTER (list_contains(broken, rule)) AS n_failed,
       count(DISTINCT account) FILTER (list_contains(broken, rule)) AS n_accounts
FROM rules LEFT JOIN checked USING (source)
GROUP BY ALL
