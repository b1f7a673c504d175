SELECT run_id, account_id, page_no, record_pos, market_sku AS product_id, r.price.value AS price,
       r.price.discount_base AS old_price, r.price.vat AS vat_code,
       CASE WHEN vat_code = 2 THEN 0.1 WHEN vat_code = 7 THEN 0.2
            WHEN vat_code IN (5, 6) OR vat_code IS NULL THEN 0 END::DOUBLE AS vat
FROM {{page_records}} r
WHERE feed = 'prices' AND market_sku <> 0 AND r.price IS NOT NULL
