SELECT api_id, product_id, date, price, lag(date) OVER w AS previous_date,
       lag(price) OVER w AS previous_price, price / nullif(previous_price, 0) AS ratio
FROM {{current_rows}}
WHERE price IS NOT NULL
WINDOW w AS (PARTITION BY api_id, product_id ORDER BY date)
QUALIFY price <> previous_price
