-- Metering from February 2024 through the as-of date, with a row's credits and date put under the month it belongs to.
SELECT *, if(month = 202403, amount, 0) AS march, if(month = 202402, amount, 0) AS february,
       if(month = 202403, usage_date, NULL) AS march_date
FROM {{dated_metering}}
WHERE usage_date BETWEEN '2024-02-01' AND '2024-03-15'
