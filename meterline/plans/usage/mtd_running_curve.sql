WITH grid AS (
    SELECT *, unnest(range(1, 32))::INTEGER AS day_of_month
    FROM (
        SELECT account, usage_date, march_date, sum(march) AS march, sum(february) AS february
        FROM {{two_month_metering}}
        GROUP BY ALL
    )
)
SELECT account, day_of_month,
       if(day_of_month <= 15, sum(if(day(usage_date) <= day_of_month, march, 0)), NULL) AS cumulative,
       sum(if(day(usage_date) <= day_of_month, february, 0)) AS prior_cumulative,
       coalesce(cumulative, sum(march) + (day_of_month - 15) * sum(march) / greatest(count(march_date), 1)) AS projected
FROM grid
GROUP BY account, day_of_month
