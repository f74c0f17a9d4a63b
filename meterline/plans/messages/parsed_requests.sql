-- Each request with `valid`, the table `lines` of its batch, and its `message`.
WITH bodies AS (
    SELECT * REPLACE (if(json_valid(body), body, '{}') AS body) FROM report_requests
), elements AS (
    SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT request_id, json_extract(body, '$.data[*]') AS items FROM bodies)
), cells AS (
    SELECT request_id, place, json_extract_string(item, '$[1]') AS label,
           if(ends_with(label, '(GB)'), '', '$') || coalesce(json_extract_string(item, '$[2]'), 'None') AS shown,
           regexp_replace(json_extract_string(item, '$[3]'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               AS change,
           json_array_length(item) = 4 AND json_type(item, '$[1]') = 'VARCHAR' AND json_type(item, '$[3]') = 'VARCHAR'
               AND json_type(item, '$[2]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'NULL') AS is_row
    FROM elements
), batches AS (
    SELECT request_id, bool_and(coalesce(is_row, false)) AS all_rows,
           list(
               label || repeat(' ', 19 - length(label)) || ' | ' || shown || repeat(' ', 12 - length(shown)) || ' | '
                   || change ORDER BY place
           ) AS rendered
    FROM cells
    GROUP BY request_id
)
SELECT bodies.* EXCLUDE (body),
       coalesce(json_type(body, '$.data') = 'ARRAY', false) AND coalesce(all_rows, true) AS valid,
       coalesce(rendered, []) AS lines,
       CASE WHEN valid THEN array_to_string(
           if(len(lines) > 0, ['Account             | Forecast*    | Change', repeat('-', 43)], []) || lines
               || ['* Forecast components may be ±15-25%'],
           chr(10)
       ) END AS message
FROM bodies LEFT JOIN batches USING (request_id)
