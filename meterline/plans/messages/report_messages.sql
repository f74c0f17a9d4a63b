-- Each account's message in both formats, as of 2024-03-15.
WITH cells AS (
    SELECT *, coalesce(name, '') AS label, if(ends_with(label, '(GB)'), '', '$') || forecast AS shown,
           unnest(CASE kind WHEN 'compute' THEN ['account'] WHEN 'storage' THEN ['account', 'name'] ELSE ['name'] END)
               AS report_format
    FROM {{text_report_lines}}
)
SELECT account, report_format, count(*) AS n_rows,
       concat_ws(
           chr(10), 'Account             | Forecast*    | Change', repeat('-', 43),
           string_agg(
               label || repeat(' ', 19 - length(label)) || ' | ' || shown || repeat(' ', 12 - length(shown)) || ' | '
                   || change,
               chr(10) ORDER BY size DESC, if(report_format = 'name', name, NULL) NULLS FIRST, kind
           ),
           '* Forecast components may be ±15-25%'
       ) AS message
FROM cells
GROUP BY account, report_format
