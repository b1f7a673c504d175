WITH listings AS MATERIALIZED (SELECT * FROM {{latest_prices}} WHERE product_id <> 0)
SELECT a.api_id,
       (row_number() OVER (PARTITION BY a.api_id ORDER BY count(*) DESC, b.api_id))::INT AS place,
       b.api_id AS rival_api_id, count(*) AS shared_products,
       count(*) FILTER (b.price < a.price) AS rival_cheaper,
       count(*) FILTER (b.price > a.price) AS rival_dearer
FROM listings a JOIN listings b ON a.product_id = b.product_id AND a.api_id <> b.api_id
GROUP BY a.api_id, b.api_id
QUALIFY place <= 5
