WITH counts AS (
    SELECT source, usage_date, count(*) AS n FROM {{source_arrivals}} GROUP BY ALL
), calendar AS (
    SELECT source, unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE AS usage_date
    FROM counts
    GROUP BY source
)
SELECT source, usage_date, coalesce(n, 0) AS n_rows, quantile_disc(coalesce(n, 0), 0.5) OVER nearby AS usual_rows,
       n_rows < 0.8 * usual_rows AS is_thin
FROM calendar LEFT JOIN counts USING (source, usage_date)
WINDOW nearby AS (PARTITION BY source, isodow(usage_date) ORDER BY usage_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
