WITH steps AS (
    SELECT *, lag(new_value) OVER (PARTITION BY api_id, product_id, fee ORDER BY date) AS old_value
    FROM {{current_rows}}
    UNPIVOT (new_value FOR fee IN (sales_percent, fbo_fulfillment_amount, equering_cost))
)
SELECT date, fee, old_value, new_value, count(*) AS listings, count(DISTINCT api_id) AS campaigns
FROM steps WHERE old_value <> new_value GROUP BY ALL
