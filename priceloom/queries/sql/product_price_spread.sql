SELECT product_id, date, count(*) AS sellers, min(price) AS low_price,
       median(price) AS median_price, max(price) AS high_price,
       first(api_id ORDER BY price, api_id) AS cheapest_api_id,
       list(price ORDER BY price)[2] AS second_price
FROM {{current_rows}}
WHERE price > 0 AND product_id <> 0
GROUP BY product_id, date
HAVING count(*) >= 2
