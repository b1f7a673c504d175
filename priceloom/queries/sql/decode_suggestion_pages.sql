SELECT run_id, account_id, page_no, record_pos,
       CAST(generate_subscripts(price_suggestion, 1) - 1 AS INT) AS item_pos,
       market_sku AS product_id,
       (unnest(price_suggestion)).type AS kind, (unnest(price_suggestion)).price AS price
FROM {{page_records}}
WHERE feed = 'suggestions' AND market_sku <> 0
