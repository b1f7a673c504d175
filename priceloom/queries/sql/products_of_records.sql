-- Each product's first offer, from the enclosing statement's feed_records.
SELECT run_id, account_id, market_sku AS product_id, first(shop_sku ORDER BY seq) AS offer_id,
       min(seq) AS first_seq, count(*) AS entries
FROM feed_records
WHERE feed = 'catalog' AND status = 'READY' AND market_sku IS NOT NULL AND shop_sku IS NOT NULL
GROUP BY run_id, account_id, market_sku
