WITH cells AS (
    SELECT *, coalesce(name, '') AS label, if(ends_with(label, '(GB)'), '', '$') || forecast AS shown,
           row_number() OVER (PARTITION BY account ORDER BY size DESC, name NULLS FIRST, kind) AS place,
           count(*) OVER (PARTITION BY account) AS n
    FROM {{text_report_lines}}
    WHERE kind != 'compute'
)
SELECT account, ((place + 49) // 50)::INTEGER AS page_no, ((n + 49) // 50)::INTEGER AS n_pages, count(*) AS n_rows,
       concat_ws(
           chr(10), 'Account             | Forecast*    | Change', repeat('-', 43),
           string_agg(
               label || repeat(' ', 19 - length(label)) || ' | ' || shown || repeat(' ', 12 - length(shown)) || ' | '
                   || change,
               chr(10) ORDER BY place
           ),
           '* Forecast components may be ±15-25%'
       ) AS message
FROM cells
GROUP BY account, page_no, n_pages
