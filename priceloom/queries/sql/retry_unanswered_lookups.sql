WITH products AS (
    SELECT *, product_id AS market_sku, offer_id AS shop_sku FROM {{dedup_products}}
), unanswered AS (
    SELECT *, 'suggestions' AS feed, 1000 AS size
    FROM products ANTI JOIN suggestion_records USING (run_id, account_id, market_sku)
    UNION ALL
    SELECT *, 'tariffs', 500
    FROM products ANTI JOIN tariff_records USING (run_id, account_id, market_sku, shop_sku)
)
SELECT run_id, account_id, feed, product_id, offer_id,
       row_number() OVER (PARTITION BY run_id, account_id, feed ORDER BY first_seq) - 1 AS position,
       position // size AS batch_no
FROM unanswered
