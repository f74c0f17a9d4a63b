WITH entries AS (
    SELECT account, usage_date, usage_in_currency AS original FROM usage_in_currency_daily
    UNION ALL BY NAME
    SELECT account, usage_date, usage_in_currency AS restated FROM {{merge_billing_restatements}}
    UNION ALL BY NAME
    SELECT DISTINCT account, usage_date, contract_number, usage_type, true AS changed FROM billing_restatements
)
SELECT account, strftime(usage_date, '%Y%m')::INTEGER AS month, coalesce(sum(original), 0) AS original_spend,
       coalesce(sum(restated), 0) AS restated_spend, count(changed) AS n_changed
FROM entries
GROUP BY ALL
