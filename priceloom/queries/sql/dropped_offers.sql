WITH offers AS (
    SELECT DISTINCT run_id, account_id, market_sku AS product_id, shop_sku AS offer_id
    FROM catalog_entries WHERE status = 'READY'
), kept AS (
    SELECT run_id, account_id, product_id, offer_id AS kept_offer_id,
           sales_percent AS kept_sales_percent
    FROM {{enrich_tariffs}}
)
SELECT run_id, account_id, product_id, offer_id, kept_offer_id, sales_percent, kept_sales_percent
FROM offers
JOIN kept USING (run_id, account_id, product_id)
LEFT JOIN {{pivot_tariffs}} USING (run_id, account_id, product_id, offer_id)
WHERE offer_id <> kept_offer_id
