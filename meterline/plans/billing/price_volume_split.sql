WITH monthly AS (
    SELECT account, month, date_trunc('month', usage_date) AS month_start, sum(coalesce(quantity, 0)) AS credits,
           sum(amount) AS cost
    FROM {{dated_billing}}
    WHERE usage_type = 'compute'
    GROUP BY ALL
    HAVING credits > 0
), pairs AS (
    SELECT new.*, new.cost - old.cost AS cost_change,
           ((new.credits - old.credits) * 10000)::HUGEINT * (old.cost * 100)::HUGEINT AS above,
           (old.credits * 10000)::HUGEINT AS below
    FROM monthly AS new JOIN monthly AS old
        ON new.account = old.account AND new.month_start = old.month_start + INTERVAL 1 MONTH
)
SELECT account, month, credits, cost, cost / credits AS effective_price, cost_change,
       (sign(above) * ((2 * abs(above) + below) // (2 * below)))::DECIMAL(36, 0) * 0.01 AS volume_effect,
       cost_change - volume_effect AS price_effect
FROM pairs
