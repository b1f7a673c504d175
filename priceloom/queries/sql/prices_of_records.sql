-- Each product's last price, old price and VAT rate, from the enclosing statement's feed_records.
SELECT run_id, account_id, market_sku AS product_id,
       last(r.price.value ORDER BY seq) FILTER (r.price.value IS NOT NULL) AS price,
       last(r.price.discount_base ORDER BY seq)
           FILTER (r.price.discount_base IS NOT NULL) AS old_price,
       last(CASE WHEN r.price.vat = 2 THEN 0.1 WHEN r.price.vat = 7 THEN 0.2
                 WHEN r.price.vat IN (5, 6) OR r.price.vat IS NULL THEN 0 END::DOUBLE
            ORDER BY seq) AS vat,
       count(*) AS records
FROM feed_records r
WHERE feed = 'prices' AND market_sku <> 0 AND r.price IS NOT NULL
GROUP BY run_id, account_id, market_sku
