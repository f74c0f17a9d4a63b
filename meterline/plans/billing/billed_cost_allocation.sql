WITH bills AS (
    SELECT account, month, sum(amount) AS bill, (abs(bill) * 100)::HUGEINT AS cents
    FROM {{dated_billing}}
    WHERE usage_type = 'compute'
    GROUP BY account, month
), weights AS (
    SELECT *, (credits * 10000)::HUGEINT AS weight, sum(weight) OVER (PARTITION BY account, month) AS all_weight
    FROM (SELECT account, month, name, sum(amount) AS credits FROM {{dated_metering}} GROUP BY ALL HAVING credits > 0)
), floors AS (
    SELECT *, cents * weight // all_weight AS whole, cents * weight % all_weight AS rest
    FROM bills JOIN weights USING (account, month)
), shares AS (
    SELECT *, row_number() OVER (w ORDER BY rest DESC, name NULLS FIRST) <= cents - sum(whole) OVER w AS gets_extra
    FROM floors
    WINDOW w AS (PARTITION BY account, month)
)
SELECT account, month, name, credits, (sign(bill) * (whole + gets_extra::INTEGER))::DECIMAL(36, 0) * 0.01 AS cost,
       false AS unallocated
FROM shares
UNION ALL
SELECT account, month, NULL, 0, bill, true FROM bills ANTI JOIN weights USING (account, month)
