WITH RECURSIVE listings AS MATERIALIZED (
    SELECT api_id, product_id, ln(price) AS y FROM {{latest_prices}}
    WHERE product_id <> 0
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 2
), effects(sweep, api_id, products, effect) AS (
    SELECT 0, api_id, count(*), 0::DOUBLE FROM listings GROUP BY api_id
    UNION ALL
    SELECT sweep + 1, api_id, count(*), avg(y - product_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY product_id) AS product_effect
        FROM listings JOIN effects USING (api_id) WHERE sweep < 10
    )
    GROUP BY sweep, api_id
)
SELECT api_id, products, exp(effect) AS price_level FROM effects WHERE sweep = 10
