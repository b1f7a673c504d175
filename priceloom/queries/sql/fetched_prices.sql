-- Each distinct price record that names a product and has a price.
SELECT DISTINCT run_id, account_id, seq, market_sku AS product_id, fetched_at,
       r.price.value AS price
FROM price_records r
WHERE market_sku <> 0 AND r.price.value IS NOT NULL
