-- Each product's last recommended price, from the enclosing statement's feed_records.
SELECT run_id, account_id, market_sku AS product_id,
       last(item.price ORDER BY seq, item_pos) AS recommended_price, count(*) AS candidates
FROM (
    SELECT *, unnest(price_suggestion) AS item, generate_subscripts(price_suggestion, 1) AS item_pos
    FROM feed_records WHERE feed = 'suggestions' AND market_sku <> 0
)
WHERE item.type = 'BUYBOX' AND item.price IS NOT NULL
GROUP BY run_id, account_id, market_sku
