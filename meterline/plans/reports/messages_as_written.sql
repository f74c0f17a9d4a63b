WITH cells AS (
    SELECT *, if(ends_with(name, '(GB)'), '', '$') || forecast AS shown FROM {{report_tables_as_written}}
)
SELECT account, report, count(*) AS n_rows,
       CASE WHEN count(name || change) = count(*) THEN concat_ws(
           chr(10), 'Account             | Forecast*    | Change', repeat('-', 43),
           string_agg(
               name || repeat(' ', 19 - length(name)) || ' | ' || shown || repeat(' ', 12 - length(shown)) || ' | '
                   || trim(change),
               chr(10) ORDER BY forecast DESC, name DESC, kind DESC
           ),
           '* Forecast components may be ±15-25%'
       ) END AS message
FROM cells
GROUP BY account, report
