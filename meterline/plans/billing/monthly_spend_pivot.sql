SELECT account, usage_type,
       sum(amount) FILTER (month = 202309) AS m202309, sum(amount) FILTER (month = 202310) AS m202310,
       sum(amount) FILTER (month = 202311) AS m202311, sum(amount) FILTER (month = 202312) AS m202312,
       sum(amount) FILTER (month = 202401) AS m202401, sum(amount) FILTER (month = 202402) AS m202402,
       sum(amount) FILTER (month = 202403) AS mtd, sum(amount) AS total
FROM {{dated_billing}}
WHERE usage_date BETWEEN '2023-09-01' AND '2024-03-15'
GROUP BY ALL
