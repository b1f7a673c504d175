SELECT *, lag(price) OVER (PARTITION BY account_id, product_id
                           ORDER BY fetched_at, run_id, seq) AS previous_price,
       CASE WHEN price > previous_price THEN 'up' ELSE 'down' END AS direction
FROM {{fetched_prices}}
WHERE price > 0
QUALIFY 10 * abs(price - previous_price) >= previous_price
