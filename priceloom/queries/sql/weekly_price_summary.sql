SELECT api_id, product_id, date_trunc('week', date)::DATE AS week_start, count(*) AS days,
       first(price ORDER BY date) AS open_price, last(price ORDER BY date) AS close_price,
       min(price) AS low_price, max(price) AS high_price, avg(price) AS mean_price,
       count(*) FILTER (old_price > price) AS discount_days
FROM {{current_rows}}
WHERE price > 0
GROUP BY ALL
