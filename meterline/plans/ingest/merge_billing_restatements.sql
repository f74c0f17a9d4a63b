SELECT account, usage_date, organization, contract_number, region, service_level, usage_type, quantity,
       usage_in_currency, change_id
FROM (SELECT * FROM usage_in_currency_daily UNION ALL BY NAME SELECT * FROM billing_restatements)
QUALIFY change_id IS NOT DISTINCT FROM
    max(change_id) OVER (PARTITION BY account, usage_date, contract_number, usage_type)
    AND is_deleted IS NOT TRUE
