SELECT run_id, account_id, page_no, record_pos,
       CAST(generate_subscripts(tariffs, 1) - 1 AS INT) AS item_pos,
       market_sku AS product_id, shop_sku AS offer_id, (unnest(tariffs)).type AS kind,
       (unnest(tariffs)).percent AS percent, (unnest(tariffs)).amount AS amount
FROM {{page_records}}
WHERE feed = 'tariffs' AND market_sku <> 0 AND shop_sku <> ''
