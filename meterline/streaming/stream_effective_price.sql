WITH metered AS (
    SELECT account, usage_date, sum(amount) AS credits FROM {{dated_metering}} GROUP BY ALL
), charged AS (
    SELECT account, usage_date, sum(amount) AS billed, max(service_level) AS service_level
    FROM {{dated_billing}}
    WHERE usage_type = 'compute'
    GROUP BY ALL
)
SELECT account, usage_date, credits, billed, billed / nullif(credits, 0) AS effective_price,
       if(service_level = 'Standard', 2, 3.7)::DECIMAL(4, 2) AS list_price
FROM metered JOIN charged USING (account, usage_date)
