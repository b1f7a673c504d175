WITH stored AS MATERIALIZED {{current_rows}},
days AS (
    SELECT api_id, product_id,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM stored GROUP BY api_id, product_id
)
SELECT api_id, product_id, date, row_id IS NOT NULL AS observed,
       arg_max(s.price, date) OVER w AS price,
       max(date) FILTER (s.price IS NOT NULL) OVER w AS price_date
FROM days LEFT JOIN stored s USING (api_id, product_id, date)
WINDOW w AS (PARTITION BY api_id, product_id ORDER BY date
             RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
