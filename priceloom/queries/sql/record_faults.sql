-- Per usable page, its keyless catalog entries and its unknown VAT codes.
SELECT run_id, account_id, feed, page_no,
       CASE feed WHEN 'catalog' THEN 'bad_catalog_entry' ELSE 'unknown_vat' END AS reason,
       count(*) AS occurrences
FROM {{page_records}} r
WHERE (feed = 'catalog' AND (market_sku IS NULL OR shop_sku IS NULL))
   OR (feed = 'prices' AND market_sku <> 0 AND r.price.vat NOT IN (2, 5, 6, 7))
GROUP BY ALL
