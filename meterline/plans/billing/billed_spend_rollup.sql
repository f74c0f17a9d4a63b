SELECT month,
       ['usage_type', 'account', 'organization', 'all'][bit_count(grouping(organization, account, usage_type)) + 1]
           AS level,
       organization, account, usage_type, sum(amount) AS spend, sum(least(amount, 0)) AS refunds,
       count(DISTINCT account) AS n_accounts
FROM {{dated_billing}}
GROUP BY month, ROLLUP (organization, account, usage_type)
