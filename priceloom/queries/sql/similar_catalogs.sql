-- Every pair of catalogs that is at least half alike, by comparing all pairs.
WITH listings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY api_id) AS products
    FROM (SELECT DISTINCT api_id, product_id FROM price_history WHERE product_id <> 0)
    QUALIFY products >= 5
)
SELECT a.api_id AS api_id_a, b.api_id AS api_id_b, a.products AS products_a,
       b.products AS products_b, count(*) AS shared_products,
       count(*) / (a.products + b.products - count(*)) AS similarity
FROM listings a JOIN listings b ON a.product_id = b.product_id AND a.api_id < b.api_id
GROUP BY a.api_id, b.api_id, a.products, b.products
HAVING similarity >= 0.5
