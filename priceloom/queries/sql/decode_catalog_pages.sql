SELECT run_id, account_id, seq AS position, page_no, market_sku AS product_id, shop_sku AS offer_id,
       market_sku IS NOT NULL AND shop_sku IS NOT NULL AS valid
FROM {{page_records}}
WHERE feed = 'catalog'
