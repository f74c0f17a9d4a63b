-- All four kinds of report line with their figures as text, rounded in whole numbers. `size` orders by exact forecast.
WITH figures AS (
    SELECT account, kind, name, forecast * (360360::HUGEINT * 1073741824 * 1000000 // parts) AS size,
           unnest([
               {figure: 'mtd', above: mtd, below: parts, places: if(unit = 'GB', 3, 2)},
               {figure: 'forecast', above: forecast, below: parts, places: if(unit = 'GB', 3, 2)},
               {figure: 'prior_month', above: prior_month, below: parts, places: if(unit = 'GB', 3, 2)},
               {figure: 'change', above: 100 * (compared - prior_month), below: nullif(prior_month, 0), places: 1}
           ], recursive := true)
    FROM {{exact_report_lines}}
), texts AS (
    SELECT *, (10 ** places)::HUGEINT AS one, (2 * abs(above) * one + abs(below)) // (2 * abs(below)) AS digits,
           if(digits > 0 AND (above < 0) != (below < 0), '-', '') || format('{:,}', digits // one) || '.'
               || lpad((digits % one)::VARCHAR, places, '0') AS text
    FROM figures
)
SELECT account, kind, name, size,
       max(text) FILTER (figure = 'mtd') AS mtd,
       max(text) FILTER (figure = 'forecast') AS forecast,
       max(text) FILTER (figure = 'prior_month') AS prior_month,
       coalesce(max(text) FILTER (figure = 'change') || '%', 'n/a') AS change
FROM texts
GROUP BY ALL
