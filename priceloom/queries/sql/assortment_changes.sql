WITH present AS (
    SELECT DISTINCT api_id, product_id, date, true AS here FROM price_history
), grid AS (
    SELECT api_id, date, product_id, here IS NOT NULL AS is_here,
           lag(here IS NOT NULL) OVER w AS was_here, lag(date) OVER w AS previous_date,
           max(date) FILTER (here) OVER (
               w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen
    FROM (SELECT DISTINCT api_id, date FROM present)
    JOIN (SELECT DISTINCT api_id, product_id FROM present) USING (api_id)
    LEFT JOIN present USING (api_id, product_id, date)
    WINDOW w AS (PARTITION BY api_id, product_id ORDER BY date)
)
SELECT api_id, date, product_id,
       CASE WHEN was_here THEN 'delisted' WHEN last_seen IS NULL THEN 'listed'
            ELSE 'relisted' END AS event,
       previous_date, last_seen
FROM grid WHERE is_here <> was_here
